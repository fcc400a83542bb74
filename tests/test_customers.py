"""Customer history and identities against hand-made rows and a plain union-find."""

from __future__ import annotations

import datetime as dt
import random

from ferry.operators.history import row_versions
from ferry.operators.identities import merge_rows, move_orders, same_person
from tests.compare import spark_rows

DAY = [dt.datetime(2026, 1, d) for d in range(1, 8)]


def test_versions_start_at_changes_only(spark):
    rows = [
        (1, "a", None, DAY[0], "/x", 0), (1, "b", None, DAY[0], "/x", 3), (1, "c", None, DAY[0], "/w", 9),  # /x, record 3 counts
        (1, "b", None, DAY[1], "/x", 0), (1, "B", None, DAY[2], "/x", 0), (1, "b", None, DAY[4], "/x", 0),
        (2, None, None, DAY[3], "/x", 1), (2, None, None, DAY[5], "/x", 1), (2, None, 1, DAY[6], "/x", 1),
        (None, "no key", None, DAY[0], "/x", 5),
    ]
    source = spark.createDataFrame(rows, "K bigint, V string, W int, _modified timestamp_ntz, _path string, _recno bigint")
    got = sorted(tuple(r) for r in row_versions(source, "K", ["K", "V", "W"]).collect())
    assert got == [
        (1, 1, DAY[0], DAY[2], "b", None), (1, 2, DAY[2], DAY[4], "B", None), (1, 3, DAY[4], None, "b", None),
        (2, 1, DAY[3], DAY[6], None, None), (2, 2, DAY[6], None, None, 1),
    ]


def test_people_are_joined_by_chains_of_shared_values(spark):
    # Made-up contact data: a long chain of shared phones, one e-mail held by many, odd values.
    rnd = random.Random(5)
    chain = list(range(100, 140))
    rnd.shuffle(chain)
    rows = [(i, f"+91 {7000000000 + k}", None) for k, pair in enumerate(zip(chain, chain[1:])) for i in pair]
    rows += [(i, None, rnd.choice([" Desk@shop.example", "desk@SHOP.example "])) for i in range(200, 230)]
    rows += [(1, "123456789", "desk at shop"), (2, "123456789", "desk at shop"), (3, None, None), (3, None, None),
             (None, "+91 7000000000", "desk@shop.example")]
    got = {r[0]: (r[1], r[2]) for r in spark_rows(same_person(spark.createDataFrame(rows, "id bigint, phone string, email string")))}
    want = {i: (100, 40) for i in range(100, 140)} | {i: (200, 30) for i in range(200, 230)} | {i: (i, 1) for i in (1, 2, 3)}
    assert got == want


def test_people_without_links_or_rows(spark):
    schema = "id bigint, phone string, email string"
    assert spark_rows(same_person(spark.createDataFrame([(7, None, None)], schema))) == [(7, 7, 1)]
    assert spark_rows(same_person(spark.createDataFrame([], schema))) == []


def test_people_are_merged_with_their_orders(spark):
    # Made-up customers: 1, 2 and 5 are one person.
    rows = spark.createDataFrame([(5, "Eve", "", True), (2, "", "Oslo", None), (1, None, "Rome", None), (1, None, "Bern", None), (3, "Cy", "", False), (None, "x", "y", None)],
                                 "CUST_ID bigint, NAME string, CITY string, ACTIVE boolean")
    ids = spark.createDataFrame([(1, 1), (2, 1), (5, 1), (3, 3)], "CUST_ID bigint, person_id bigint")
    orders = spark.createDataFrame([(10, 5), (11, 5), (12, 1), (13, 9), (14, None), (14, None)], "ORDER_ID bigint, CUST_ID bigint")
    merged = merge_rows(rows, ids, orders)
    assert sorted(map(tuple, merged.collect())) == [(1, [1, 2, 5], 3, "Eve", "Bern", True), (3, [3], 0, "Cy", None, False)]
    moved = move_orders(orders, ids)
    assert sorted((r["ORDER_ID"], r["CUST_ID"] or 0) for r in moved.collect()) == [(10, 1), (11, 1), (12, 1), (13, 9), (14, 0), (14, 0)]
    assert sorted(map(str, move_orders(moved, ids).collect())) == sorted(map(str, moved.collect()))
