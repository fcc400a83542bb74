"""The quality cut is an exact quantile, also with many equal margins."""

from __future__ import annotations

import random

import pytest

from ferry.llm.quality_ranking import cut_between


def test_cut_equals_sorting(spark):
    draw = random.Random(8)
    values = [draw.gauss(0, 1) for _ in range(4000)] + [0.25] * 3000 + [draw.choice([-1.0, 0.5]) for _ in range(2000)]
    margins = spark.createDataFrame([(v,) for v in values], "margin double").cache()
    ordered = sorted(values)
    at_tie = ordered.index(0.25)
    for n_below in (1, 700, at_tie, at_tie + 1500, at_tie + 3000, len(values) - 1):
        assert cut_between(margins, n_below, len(values), accuracy=100) == pytest.approx(sum(ordered[n_below - 1:n_below + 1]) / 2)
