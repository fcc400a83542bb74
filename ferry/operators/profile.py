"""Table profiling and the normalization-need score (0 good .. 100 bad).

The score adds 10 points per redundant text-like column (few distinct values for
its row count), 30 when more than 30% of all cells are NULL and 20 when the table
has more than 15 columns, capped at 100.  Everything a table's score needs -- row
count, NULLs per column and distinct values per candidate column -- comes from one
aggregation over the table.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REDUNDANCY_RATIO = 10       # redundant when distinct * 10 < rows
SPARSE_NUM, SPARSE_DEN = 3, 10  # sparse when null_cells / cells > 3/10
WIDE_COLUMNS = 15
POINTS_REDUNDANT, POINTS_SPARSE, POINTS_WIDE = 10, 30, 20
# Sketch size for estimated distinct counts: relative standard error ~0.8%.
HLL_LG_K = 14

REDUNDANT_NOTE = "High Redundancy in: {}. Suggest extracting to master tables."
SPARSE_NOTE = "Sparse Data ({}% Empty). Potential 1NF violation."
WIDE_NOTE = "Table is too wide ({} columns). Consider vertical partitioning."
GOOD_NOTE = "Structure looks good."
EMPTY_NOTE = "Table is empty."


def _fmt(note: str, spec: str) -> str:
    """A note as a format string: literal '%' escaped, the placeholder as ``spec``."""
    return note.replace("%", "%%").replace("{}", spec)


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.StringType, T.DateType)):
        return "text"
    if isinstance(dtype, T.BooleanType):
        return "bool"
    return "other"


@dataclass(frozen=True)
class ColumnInfo:
    name: str
    ordinal: int
    kind: str


def _distinct(c: Column, approx: bool) -> Column:
    if approx:
        # Values are hashed to 64 bits first: the sketch ignores empty strings,
        # which are values here.
        hashed = F.when(c.isNotNull(), F.xxhash64(c))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_LG_K))
    return F.count_distinct(c)


def table_profile(df: DataFrame, approx: bool = False, all_columns: bool = False) -> tuple[DataFrame, list[ColumnInfo]]:
    """One-row aggregate: ``rows``, ``nulls_<i>`` per column and ``distinct_<i>`` per
    text-like column (all columns with ``all_columns``)."""
    infos = [ColumnInfo(f.name, i + 1, _kind(f.dataType)) for i, f in enumerate(df.schema.fields)]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(infos):
        aggs.append(F.count_if(F.col(c.name).isNull()).alias(f"nulls_{i}"))
        if all_columns or c.kind in ("text", "bool"):
            aggs.append(_distinct(F.col(c.name), approx).alias(f"distinct_{i}"))
    return df.agg(*aggs), infos


def column_stats(df: DataFrame, table_name: str, approx: bool = False, all_columns: bool = False) -> DataFrame:
    """Long form of :func:`table_profile`: one row per column with table_name,
    column_name, ordinal, kind, rows, null_count, distinct_values and candidate
    (text-like: string and date columns, booleans with a NULL)."""
    prof, infos = table_profile(df, approx, all_columns)
    entries = []
    for i, c in enumerate(infos):
        has_distinct = all_columns or c.kind in ("text", "bool")
        distinct = F.col(f"distinct_{i}") if has_distinct else F.lit(None)
        nulls = F.col(f"nulls_{i}")
        candidate = F.lit(c.kind == "text") if c.kind != "bool" else nulls > 0
        entries.append(F.struct(
            F.lit(c.name).alias("column_name"), F.lit(c.ordinal).alias("ordinal"),
            F.lit(c.kind).alias("kind"), nulls.cast("bigint").alias("null_count"),
            distinct.cast("bigint").alias("distinct_values"), candidate.alias("candidate"),
        ))
    return prof.select(F.lit(table_name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"),
                       F.inline(F.array(*entries)))


def redundant(distinct: Column, rows: Column) -> Column:
    return (distinct > 1) & (distinct * REDUNDANCY_RATIO < rows)


def redundancy(stats: DataFrame) -> DataFrame:
    """Candidate columns with their distinct count and redundancy flag."""
    return stats.filter("candidate").select(
        "table_name", "column_name", "ordinal", "rows", "distinct_values",
        redundant(F.col("distinct_values"), F.col("rows")).alias("redundant"),
    )


def null_density(stats: DataFrame) -> DataFrame:
    """Per table: rows, columns, cells, NULL cells, truncated NULL percentage, sparse."""
    per = stats.groupBy("table_name").agg(
        F.first("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("columns"),
        F.sum("null_count").cast("bigint").alias("null_cells"),
    )
    cells = (F.col("rows") * F.col("columns")).cast("bigint")
    return per.select(
        "table_name", "rows", "columns", cells.alias("cells"), "null_cells",
        F.when(cells == 0, F.lit(0)).otherwise(F.floor(F.col("null_cells") * 100 / cells)).cast("int").alias("null_pct"),
        (F.col("null_cells") * SPARSE_DEN > cells * SPARSE_NUM).alias("sparse"),
    )


def nds_scores(stats: DataFrame) -> DataFrame:
    """Per table: nds_score, redundant columns in column order and the details text."""
    red = redundancy(stats).filter("redundant").groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "column_name"))).alias("r")
    ).select("table_name", F.transform("r", lambda s: s["column_name"]).alias("redundant_columns"))
    dens = null_density(stats)
    j = dens.join(red, "table_name", "left").withColumn(
        "redundant_columns", F.coalesce("redundant_columns", F.array().cast("array<string>"))
    )
    n_red = F.size("redundant_columns")
    wide = F.col("columns") > WIDE_COLUMNS
    score = F.least(
        F.lit(100),
        n_red * POINTS_REDUNDANT
        + F.when(F.col("sparse"), POINTS_SPARSE).otherwise(0)
        + F.when(wide, POINTS_WIDE).otherwise(0),
    )
    notes = F.array_compact(F.array(
        F.when(n_red > 0, F.format_string(_fmt(REDUNDANT_NOTE, "%s"), F.array_join("redundant_columns", ", "))),
        F.when(F.col("sparse"), F.format_string(_fmt(SPARSE_NOTE, "%d"), F.col("null_pct"))),
        F.when(wide, F.format_string(_fmt(WIDE_NOTE, "%d"), F.col("columns"))),
    ))
    body = F.when(F.size(notes) > 0, F.array_join(notes, " ")).otherwise(F.lit(GOOD_NOTE))
    empty = F.col("rows") == 0
    final_score = F.when(empty, F.lit(0)).otherwise(score).cast("int")
    details = F.when(empty, F.lit("Score: 0/100. " + EMPTY_NOTE)).otherwise(
        F.concat(F.lit("Score: "), score.cast("string"), F.lit("/100. "), body)
    )
    return j.select(
        "table_name", final_score.alias("nds_score"),
        F.when(empty, F.array().cast("array<string>")).otherwise(F.col("redundant_columns")).alias("redundant_columns"),
        details.alias("details"),
    )


def stats_for(tables: dict[str, DataFrame], approx: bool = False, all_columns: bool = False) -> DataFrame:
    parts = [column_stats(df, name, approx, all_columns) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_values(tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values of every string column.

    Values are counted with map-side partial aggregation; the per-column top-k is
    a row_number limit, which Spark applies per partition before the shuffle."""
    parts = []
    for name, df in tables.items():
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strings:
            continue
        parts.append(df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
            for c in strings
        ]))))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.filter(F.col("value").isNotNull()).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("n_rows").desc(), F.col("value"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "table_name", "column_name", F.col("rank").cast("int"), "value", F.col("n_rows").cast("bigint")
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def quantiles(df: DataFrame, table_name: str, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy of n) of numeric columns."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), list(QUANTILES), accuracy).alias(f"q{i}")
            for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        for j, q in enumerate(QUANTILES):
            entries.append(F.struct(
                F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(q).alias("q"), F.try_element_at(F.col(f"q{i}"), F.lit(j + 1)).alias("value"),
            ))
    return row.select(F.inline(F.array(*entries)))


def _lhs_groups(df: DataFrame, pairs: set[tuple[int, int]], part: int = 1) -> DataFrame:
    """Per left side of ``pairs`` (column indexes): its distinct values, its most frequent value's
    rows and, per column, whether each value goes with one value of that column.

    Each row is unpivoted once per left side; one grouped aggregation keeps, per right side, the
    least and greatest 64-bit hash (NULL hashed as its own value), so the group buffers stay
    fixed width.  With ``part`` n, only every n-th value of each left side is looked at.
    """
    cols = df.columns
    n, sides = len(cols), sorted({i for i, _ in pairs})
    hashed = df.select(*[F.col(c).cast("string").alias(f"v{i}") for i, c in enumerate(cols)],
                       *[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(f"h{i}") for i, c in enumerate(cols)])
    lhs_rows = hashed.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("lhs"), F.col(f"v{i}").alias("lv"),
                 *[(F.col(f"h{j}") if (i, j) in pairs else F.lit(None).cast("bigint")).alias(f"r{j}") for j in range(n)])
        for i in sides
    ])))
    if part > 1:
        lhs_rows = lhs_rows.filter(F.pmod(F.xxhash64("lv"), F.lit(part)) == 0)
    aggs = [F.count(F.lit(1)).alias("cnt")]
    for j in range(n):
        aggs += [F.min(f"r{j}").alias(f"mn{j}"), F.max(f"r{j}").alias(f"mx{j}")]
    single = [F.bool_and(F.col(f"mn{j}") == F.col(f"mx{j}")).alias(f"h{j}") for j in range(n)]
    return lhs_rows.groupBy("lhs", "lv").agg(*aggs).groupBy("lhs").agg(
        F.count(F.lit(1)).alias("lhs_distinct"), F.max("cnt").alias("max_cnt"), *single)


def functional_dependencies(df: DataFrame, table_name: str) -> DataFrame:
    """Single-column dependencies lhs -> rhs that hold (NULL equals NULL) and whose
    lhs repeats at least once.

    Most pairs of columns are ruled out by a part of the values of their left side; only the
    others are checked, and shuffled, over all rows.  A false "holds" would need a 64-bit hash
    collision inside one group.
    """
    cols = df.columns
    n = len(cols)
    pairs = {(i, j) for i in range(n) for j in range(n) if i != j}
    if pairs:
        failed = {(r["lhs"], j) for r in _lhs_groups(df, pairs, REFUTE_PART).collect() for j in range(n) if r[f"h{j}"] is False}
        pairs -= failed
    if not pairs:
        return df.sparkSession.createDataFrame([], "table_name string, lhs string, rhs string, lhs_distinct bigint")
    entries = [F.struct(F.lit(j).alias("rhs"), F.col(f"h{j}").alias("holds")) for j in range(n)]
    names = F.array(*[F.lit(c) for c in cols])
    out = _lhs_groups(df, pairs).filter(F.col("max_cnt") >= 2).select("lhs", "lhs_distinct", F.inline(F.array(*entries)))
    return out.filter("holds").select(
        F.lit(table_name).alias("table_name"),
        F.element_at(names, F.col("lhs") + 1).alias("lhs"),
        F.element_at(names, F.col("rhs") + 1).alias("rhs"),
        F.col("lhs_distinct").cast("bigint"),
    )


def unique_sets(hashed: DataFrame, sets: list[tuple[int, ...]], part: int = 1) -> list[tuple[int, ...]]:
    """The column sets (by index, up to three columns) on which no two different rows agree.

    ``hashed`` has two arrays of 64-bit hashes, one hash per column, and a hash of the row.
    Every row is emitted once per set with the set's hash pair; a set is unique when each pair
    has one row hash.  The sets are data, so the plan stays small however many there are.
    With ``part`` n, only every n-th value of each set is looked at: sets that fail there are
    not unique, the others still have to be checked in full.
    """
    if not sets:
        return []
    listed = json.dumps([dict(zip("sijk", (n, *members))) for n, members in enumerate(sets)])
    rows = hashed.select("*", F.inline(F.from_json(F.lit(listed), "array<struct<s:int,i:int,j:int,k:int>>")))
    pair = [F.xxhash64(F.lit(salt), *[F.get(F.col(a), F.col(i)) for i in "ijk"]) for salt, a in enumerate(("a", "b"))]
    values = rows.select("s", pair[0].alias("h1"), pair[1].alias("h2"), "row")
    if part > 1:
        values = values.filter(F.pmod("h1", F.lit(part)) == 0)
    repeated = values.groupBy("s", "h1", "h2").agg(F.min("row").alias("lo"), F.max("row").alias("hi")).filter("lo != hi")
    bad = {r["s"] for r in repeated.select("s").distinct().collect()}
    return [members for n, members in enumerate(sets) if n not in bad]


# Most column sets repeat early: a part of the rows, then a part of the values, rules them out.
REFUTE_PART = 64


def key_candidates(df: DataFrame, table_name: str, max_size: int = 3) -> DataFrame:
    """Minimal unique column sets of up to ``max_size`` (at most three) columns, level by level.

    Exact copies of a row count as one.  Sets that repeat in a part of the table are dropped
    first; the rest are checked over all rows, unless one of their subsets is unique.  The
    set ids that repeat are read to the driver to plan the next step."""
    cols = df.columns
    a, b = ([F.xxhash64(F.lit(salt), F.col(c).isNull(), F.col(c)) for c in cols] for salt in ("a", "b"))
    hashed = df.select(F.array(*a).alias("a"), F.array(*b).alias("b")).withColumn("row", F.xxhash64("a", "b"))
    left = [s for size in range(1, max_size + 1) for s in combinations(range(len(cols)), size)]
    left = unique_sets(hashed.filter(F.pmod("row", F.lit(REFUTE_PART)) == 0), left)
    left = unique_sets(hashed, left, REFUTE_PART)
    found: list[tuple[int, ...]] = []
    for size in range(1, max_size + 1):
        found += unique_sets(hashed, [s for s in left if len(s) == size and not any(set(u) <= set(s) for u in found)])
    rows = [(table_name, [cols[i] for i in s], len(s)) for s in found]
    return df.sparkSession.createDataFrame(rows, "table_name string, columns array<string>, size int")
