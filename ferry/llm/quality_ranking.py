"""Document quality scores learned from pairwise preferences.

A Bradley-Terry model: document a is preferred to b with probability
sigmoid(score(a) - score(b)), and a score is a weighted sum of text features.  The
weights minimise the logistic loss on the feature differences of pairs of one good and
one poor document.  The cut between keeping and rejecting is a quantile of the scores of all
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import checkpoint_root
from .samples import held_out, labelled_sample
from .word_arrays import mix, pieces, shingles, split_words, sums_by_text

CUT_SCORE = 0.3

_KINDS = np.full(256, 6)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t\r", b"\n", b".,;:'\"?!()-")):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 7


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; all 0 but the length terms for an empty or null one.

    Shares of eight kinds of bytes, of distinct words and word triples and of words that
    repeat the one before, and the logarithms of word length, line length and word count.
    """
    found = split_words(texts)
    n, hashes, bounds = len(texts), found.hashes(), found.bounds
    size = np.maximum(np.diff(found.text_ends), 1)
    row = np.repeat(np.arange(n), np.diff(found.text_ends))
    kinds = np.bincount(row * 8 + _KINDS[found.data], minlength=8 * n).reshape(n, 8)
    n_words = np.diff(bounds)

    def distinct(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        of = np.repeat(np.arange(n, dtype=np.uint64), np.diff(ends))
        ordered = np.sort((mix(values) >> np.uint64(24)) | (of << np.uint64(40)))
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        return np.bincount((ordered >> np.uint64(40)).astype(np.int64), weights=new, minlength=n) / np.maximum(np.diff(ends), 1)

    repeated = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
    return np.column_stack([
        kinds / size[:, None], distinct(hashes, bounds), distinct(*shingles(hashes, bounds, 3)),
        sums_by_text(repeated, bounds) / np.maximum(n_words, 1),
        np.log1p(size / np.maximum(n_words, 1)), np.log1p(size / (kinds[:, 4] + 1)), np.log1p(n_words)])


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def margin(self, texts: pa.Array) -> np.ndarray:
        """How far each text lies above the cut, without bounds."""
        return ((text_features(texts) - self.centre) / self.scale) @ self.weights - self.cut

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1; ``CUT_SCORE`` and more is worth keeping."""
        margin = self.margin(texts)
        return 1 / (1 + np.exp(-np.clip(margin + np.log(CUT_SCORE / (1 - CUT_SCORE)), -30, 30)))


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs_for_each: int = 20,
                    penalty: float = 1e-3) -> QualityModel:
    """Learn weights from pairs: every document of the rarer label with some of the other.

    The cut is left at 0.  With one label only, all documents score ``CUT_SCORE``.
    """
    n_features = features.shape[1]
    centre, scale = (features.mean(0), features.std(0) + 1e-6) if len(features) else (np.zeros(n_features), np.ones(n_features))
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return QualityModel(centre, scale, np.zeros(len(centre)))
    x, draw = (features - centre) / scale, np.random.default_rng(5)
    n = pairs_for_each * min(len(better), len(worse))
    rarer = np.resize(min(better, worse, key=len), n)
    other = draw.choice(max(worse, better, key=len), n)
    a, b = (rarer, other) if good[rarer[0]] else (other, rarer)
    differences, w = x[a] - x[b], np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(np.clip(differences @ w, -30, 30)))
        gradient = penalty * w - differences.T @ p / n
        curvature = (differences * (p * (1 - p))[:, None]).T @ differences / n + penalty * np.eye(len(w))
        w -= np.linalg.solve(curvature, gradient)
    return QualityModel(centre, scale, w)


def cut_between(margins: DataFrame, n_below: int, n: int, accuracy: int = 10_000) -> float:
    """The middle between the ``n_below``-th smallest of ``n`` margins and the next one.

    Approximate quantiles enclose the place more and more closely, until at most ``accuracy``
    different margins lie between them.  Those are fetched with their counts.
    """
    near, before, inside, different = margins, 0, n, accuracy + 1
    while different > accuracy:
        rank = n_below - before
        around = [max(0.0, rank / inside - 3 / accuracy), min(1.0, (rank + 1) / inside + 3 / accuracy)]
        low, high = near.agg(F.percentile_approx("margin", around, accuracy)).first()[0]
        near = margins.where(F.col("margin").between(low, high))
        before = margins.where(F.col("margin") < low).count()
        inside, different = near.agg(F.count("margin"), F.count_distinct("margin")).first()
    values = sorted(near.groupBy("margin").count().collect())
    reached = before + np.cumsum([r["count"] for r in values])
    return float(np.mean([values[np.searchsorted(reached, rank)]["margin"] for rank in (n_below, n_below + 1)]))


def train_quality(docs: DataFrame, labels: DataFrame, most_of_a_label: int = 5000, label: str = "quality",
                  key: str = "doc_id", text: str = "text") -> QualityModel:
    """Fit the weights on at most ``most_of_a_label`` documents of each label, and the cut on all labelled ones.

    The cut rejects as many labelled documents as are poor.  Held-out documents take no part.
    """
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, {0: most_of_a_label, 1: most_of_a_label}, key, text)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                rows = text_features(part.column("text"))
                yield pa.record_batch({"label": part.column("label"), "features": pa.array(list(rows), pa.list_(pa.float64()))})

    found = sample.select("label", "text").mapInArrow(features, "label int, features array<double>").toArrow()
    x = np.array(found.column("features").to_pylist(), float).reshape(len(found), text_features(pa.array([""])).shape[1])
    order = np.lexsort(x.T) if len(x) else []
    model = fit_preferences(x[order], np.asarray(found.column("label"))[order] == 1)
    if not model.weights.any():
        return model

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                yield pa.record_batch({"key": part.column("key"), "margin": pa.array(model.margin(part.column("text")))})

    source = docs.where(~held_out(F.col(key))).select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    margins = source.mapInArrow(measured, StructType([source.schema["key"], StructField("margin", DoubleType())])).join(
        known, "key").select("label", "margin").checkpoint()
    n, good = margins.agg(F.count("*"), F.sum("label")).first()
    model.cut = cut_between(margins, n - good, n)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the column ``out`` (replacing one of that name) to all rows; null and empty texts are scored too."""
    rest = docs.drop(out)
    schema = StructType([*rest.schema, StructField(out, DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column(text)))],
                                                 names=[*part.schema.names, out])

    return rest.mapInArrow(scored, schema)
