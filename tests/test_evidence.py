"""Decoding losses, running profiles and foreign-key candidates against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from ferry.operators.references import foreign_key_candidates
from ferry.operators.running_profile import ProfileStore, profile_by_day
from ferry.plans import landing
from tests import dbf_model as M

FILE = "path string, modification_time timestamp_ntz, length bigint, content binary"


def test_losses_name_the_first_reason(spark, small_dir, tmp_path):
    # A made-up export with one oddity for each field and record.
    fields = [("N0", "N", 9, 0), ("N2", "N", 9, 2), ("D", "D", 8, 0), ("L", "L", 1, 0), ("C", "C", 6, 0)]
    rows = [["0042", "1.50", "20240229", "T", "fine"], ["1,234", "12.345", "20230229", "?", b"caf\xe9"], ["12.6", "*****", "", "", ""],
            ["1,234", "-.5", "00000000", "n", " a\tb"], ["-0", "7.", "20240101", "Y", "x"], ["12-", "1.2.3", "20240101", "Y", "x"], ["12.0", "-", "20240101", "\x00", "x"]]
    data = M.make_dbf(fields, rows)
    spark.createDataFrame([("/a/T.dbf", dt.datetime(2026, 1, 1), len(data), bytearray(data))], FILE).write.parquet(f"{tmp_path}/landing_files.parquet")
    spark.createDataFrame([], FILE).write.parquet(f"{tmp_path}/branch_files.parquet")
    got = {(r["field_name"], r["source_text"]): (r["reason"], r["n_values"]) for r in landing.decode_losses(spark, str(tmp_path)).collect()}
    assert got == {
        ("N0", "1,234"): ("NUMBER", 2), ("N0", "12.6"): ("NUMBER", 1), ("N0", "12-"): ("NUMBER", 1),
        ("N2", "12.345"): ("NUMBER", 1), ("N2", "*****"): ("NUMBER", 1), ("N2", "1.2.3"): ("NUMBER", 1), ("N2", "-"): ("NUMBER", 1),
        ("D", "20230229"): ("DATE", 1), ("D", "00000000"): ("DATE", 1), ("L", "?"): ("LOGICAL", 1),
        ("C", "caf\xe9"): ("CHARACTERS", 1), ("C", "a\tb"): ("CHARACTERS", 1)}


def test_running_profile_reads_each_file_once(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/landing_files.parquet").unionByName(spark.read.parquet(f"{small_dir}/branch_files.parquet"))
    store = ProfileStore(spark, str(tmp_path))
    store.add(files.where("path like '%branch%'"))  # the newer files first
    for _ in range(2):
        store.add(files)
    texts, records, days, seen = defaultdict(list), Counter(), defaultdict(set), {}
    for row in files.collect():
        path, content, day = row["path"], bytes(row["content"]), row["modification_time"].date()
        if not path.lower().endswith(".dbf") or len(content) < 32:
            continue
        table = path.rsplit("/", 1)[1][:-4].lower()
        days[table].add(day)
        for field in M.read_header(content)[3]:
            if field["name"]:
                at = table, field["name"].upper()
                seen[at] = min(day, seen.get(at, day))
        for _, deleted, fields, _ in M.records(content):
            if not deleted:
                records[table, day] += 1
                for name, text in fields.items():
                    texts[table, name.upper()].append((day, text))
    want = {}
    for (table, field), first in seen.items():
        for day in days[table]:
            if day >= first:
                values = [t for d, t in texts[table, field] if d <= day and t is not None]
                want[day, table, field] = sum(n for (t, d), n in records.items() if t == table and d <= day), len(values), len(set(values))
    got = {(r["run_date"], r["table_name"], r["field_name"]): r for r in profile_by_day(store.profiles()).collect()}
    assert set(got) == set(want)
    for at, (rows, filled, distinct) in want.items():
        assert (got[at]["rows"], got[at]["filled"]) == (rows, filled)
        assert abs(got[at]["approx_distinct"] - distinct) <= (0 if distinct <= 100 else 0.05 * distinct)


def test_profiles_are_written_by_many_tasks(spark, small_dir, tmp_path):
    # As with more profiles than one task takes: no small partitions merged, none broadcast.
    store = ProfileStore(spark, str(tmp_path))
    large = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {option: spark.conf.get(option) for option in large}
    try:
        for option, value in large.items():
            spark.conf.set(option, value)
        store.add(spark.read.parquet(f"{small_dir}/landing_files.parquet"))
    finally:
        for option, value in before.items():
            spark.conf.set(option, value)
    assert len(store.profiles().inputFiles()) > 1


def test_foreign_key_candidates(spark):
    tables = {"a": ([(1, "x", 1), (1, "y", 3), (2, "", None), (None, "X", 9)], "id bigint, t string, up int"),
              "b": ([(1, "x"), (3, "x"), (3, None)], "a_id int, t string"), "c": ([(5.0,)], "price double")}
    columns = {(t, f.split()[0]): [r[i] for r in rows if r[i] not in (None, "")]
               for t, (rows, ddl) in tables.items() if t != "c" for i, f in enumerate(ddl.split(", "))}
    want = set()
    for child, mine in columns.items():
        for parent, other in columns.items():
            shared = set(mine) & set(other)
            if child != parent and shared:
                want.add((*child, *parent, len(set(mine)), len(shared), sum(v not in shared for v in mine), sum(n > 1 for n in Counter(other).values())))
    got = foreign_key_candidates({t: spark.createDataFrame(rows, ddl) for t, (rows, ddl) in tables.items()})
    assert {tuple(r) for r in got.collect()} == want and len(want) == got.count()
