"""Ordered scans within a key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so
a single hot key (say a third of a 100 TB log) becomes one enormous sort. This operator
splits hot keys into chunks and stitches the chunks back together:

1. Count rows per key (partial aggregation, so skew does not hurt). Keys with more than
   ``hot_rows`` rows are *hot*; there are at most ``total / hot_rows`` of them. When no key
   is hot the scan is a plain window per key.
2. For each hot key, approximate quantiles of ``split_value`` (a number that never
   decreases along the order) cut it into about ``4 * n / hot_rows`` chunks. A row's chunk
   is the number of cut points at or below its split value, found by binary search.
3. Run the window per ``(key, chunk)``.
4. Per chunk of a hot key, aggregate its totals and its first row (partial aggregation);
   a window over this small table gives each chunk the totals of the chunks before it and
   the first row of the next non-empty chunk. A broadcast join adds them back.

The broadcast tables hold one row per hot key and one per chunk, at most
``(1 + 4) * total / hot_rows + 4 * hot keys`` rows. Correctness only needs the chunk
number to be monotone in the order; the cut points only affect balance (rows that share
one split value, and one tie value where there is one, always share a chunk).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_ROWS_CONF = "spark.chronoledger.hotKeyRows"
DEFAULT_HOT_ROWS = 1_000_000
CHUNKS_PER_HOT_SHARE = 4
MAX_GRID = 16_384

_BUCKET = "_chunk"


@dataclass(frozen=True)
class SortTerm:
    """One term of a total order: an expression, its direction and where NULLs go."""

    expr: Column
    ascending: bool = True
    nulls_first: bool = True

    def sort_expr(self) -> Column:
        if self.ascending:
            return self.expr.asc_nulls_first() if self.nulls_first else self.expr.asc_nulls_last()
        return self.expr.desc_nulls_first() if self.nulls_first else self.expr.desc_nulls_last()

    def struct_fields(self, i: int) -> list[Column]:
        """Fields whose ascending comparison reproduces this term (for ``min`` over structs)."""
        null_rank = self.expr.isNotNull() if self.nulls_first else self.expr.isNull()
        # descending terms are numeric, so negating flips their order
        value = self.expr if self.ascending else -self.expr
        return [null_rank.alias(f"n{i}"), value.alias(f"v{i}")]


def asc(c: Column | str, nulls_first: bool = True) -> SortTerm:
    return SortTerm(F.col(c) if isinstance(c, str) else c, True, nulls_first)


def desc(c: Column | str, nulls_first: bool = False) -> SortTerm:
    return SortTerm(F.col(c) if isinstance(c, str) else c, False, nulls_first)


def order_struct(order: list[SortTerm]) -> Column:
    """A struct whose natural ascending order is ``order``."""
    fields: list[Column] = []
    for i, term in enumerate(order):
        fields.extend(term.struct_fields(i))
    return F.struct(*fields)


def _count_at_or_below(cuts: Column, value: Column, steps: int) -> Column:
    """Number of elements of the sorted array ``cuts`` that are <= ``value`` (binary search).

    A NULL array or value gives 0.
    """
    init = F.struct(F.lit(0).alias("lo"), F.coalesce(F.size(cuts), F.lit(0)).alias("hi"))

    def step(acc, _):
        mid = ((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(cuts, mid + 1) <= value
        return F.when(
            acc["lo"] < acc["hi"],
            F.when(go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))).otherwise(
                F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
            ),
        ).otherwise(acc)

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])
    return F.when(cuts.isNull() | value.isNull(), F.lit(0)).otherwise(found).cast("long")


def _split_ties(base: DataFrame, keys: list[str], hot: DataFrame) -> DataFrame:
    """Move a hot key's ``_split`` towards the next whole number by the place of ``_tie`` in the key's own range.

    Ids of one key may lie close together anywhere, so the range is taken per key: one row for each hot key.
    """
    spans = (
        base.join(F.broadcast(hot.select(*keys)), on=keys, how="left_semi")
        .groupBy(*keys)
        .agg(F.min("_tie").alias("_lo"), F.max("_tie").alias("_hi"))
    )
    place = (F.col("_tie") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + 1)
    joined = base.join(F.broadcast(spans), on=keys, how="left")
    return joined.withColumn("_split", F.col("_split") + F.coalesce(place, F.lit(0.0))).drop("_lo", "_hi", "_tie")


def hot_rows_setting(spark) -> int:
    return int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[SortTerm],
    split_value: Column,
    running: dict[str, Column] | None = None,
    following: dict[str, Column] | None = None,
    hot_rows: int | None = None,
    preceding_max: dict[str, Column] | None = None,
    key_counts_from: DataFrame | None = None,
    key_count_weight: int = 1,
    tie_value: Column | None = None,
) -> DataFrame:
    """Add, per row, running sums and next-row values within ``keys`` under ``order``.

    * ``running``: name -> numeric addend; the output column is the inclusive running sum
      of the addend in order (``F.lit(1)`` gives the row number).
    * ``following``: name -> expression; the output column is the expression's value on
      the next row of the same key, NULL on the last row.
    * ``preceding_max``: name -> expression; the output column is the greatest value of the
      expression over the rows before this one in the same key (NULL for the first row).
    * ``split_value``: a number that never decreases along ``order`` within a key (NULL
      only where such rows sort first).

    * ``tie_value``: a number that never decreases along ``order`` among rows of one whole-numbered
      ``split_value``, such as a final id. It lets hot keys be cut inside long runs of ties.

    Descending terms of ``order`` must be numeric (see :func:`day_number`).

    ``key_counts_from`` (a DataFrame with the key columns, e.g. the raw rows before a
    de-duplication) can stand in for ``df`` when finding hot keys: its counts only need
    to be upper bounds (after multiplying by ``key_count_weight``), and reading just the
    key columns is cheaper than computing ``df``.

    ``order`` should be total (end with a unique column) when ``following`` or row numbers
    must be deterministic.
    """
    running = running or {}
    following = following or {}
    preceding_max = preceding_max or {}
    spark = df.sparkSession
    hot_rows = hot_rows or hot_rows_setting(spark)

    base = df.withColumn("_split", split_value.cast("double"))
    for name, expr in following.items():
        base = base.withColumn(f"_f_{name}", expr)
    for name, expr in running.items():
        base = base.withColumn(f"_r_{name}", expr)
    for name, expr in preceding_max.items():
        base = base.withColumn(f"_m_{name}", expr)
    if tie_value is not None:
        base = base.withColumn("_tie", tie_value.cast("double"))

    # 1. hot keys (one scalar reaches the driver: the largest number of chunks).
    counted = key_counts_from.select(*keys) if key_counts_from is not None else base
    counts = (
        counted.groupBy(*keys)
        .agg((F.count(F.lit(1)) * F.lit(key_count_weight)).alias("_n"))
        .where(F.col("_n") > F.lit(hot_rows))
    )
    parts_expr = (F.ceil(F.col("_n") / F.lit(hot_rows)) * F.lit(CHUNKS_PER_HOT_SHARE)).cast("int")
    max_parts = counts.agg(F.max(parts_expr)).first()[0]
    if max_parts is None:
        return plain_ordered_scan(df, keys, order, running, following, preceding_max)
    grid = min(int(max_parts), MAX_GRID)
    if tie_value is not None:
        base = _split_ties(base, keys, counts)

    # 2. cut points per hot key from approximate quantiles, thinned to the key's own need.
    percentages = [i / grid for i in range(1, grid)] or [0.5]
    quantiles = (
        base.join(F.broadcast(counts), on=keys, how="left_semi")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.percentile_approx("_split", percentages, max(10_000, 8 * grid)).alias("_q"),
        )
    )
    need = F.least(parts_expr, F.lit(grid))
    cuts = F.array_sort(
        F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), F.greatest(need - 1, F.lit(1))),
                lambda i: F.element_at(F.col("_q"), F.greatest((i * F.size("_q") / need).cast("int"), F.lit(1))),
            )
        )
    )
    hot = quantiles.select(*keys, cuts.alias("_cuts"))
    steps = max(1, math.ceil(math.log2(grid + 1)) + 1)
    bucketed = (
        base.join(F.broadcast(hot), on=keys, how="left")
        .withColumn(_BUCKET, _count_at_or_below(F.col("_cuts"), F.col("_split"), steps))
        .withColumn("_is_hot", F.col("_cuts").isNotNull())
        .drop("_cuts")
    )

    # 3. window per (key, chunk).
    sort_exprs = [t.sort_expr() for t in order]
    w = Window.partitionBy(*keys, _BUCKET).orderBy(*sort_exprs)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = bucketed
    for name in running:
        scanned = scanned.withColumn(f"_local_{name}", F.sum(f"_r_{name}").over(w_run))
    for name in following:
        scanned = scanned.withColumn(f"_lnext_{name}", F.lead(f"_f_{name}").over(w))
    for name in preceding_max:
        scanned = scanned.withColumn(
            f"_lmax_{name}", F.max(f"_m_{name}").over(w.rowsBetween(Window.unboundedPreceding, -1))
        )
    if following:
        scanned = scanned.withColumn("_last_in_chunk", F.lead(F.lit(True), 1, False).over(w) == F.lit(False))

    # 4. stitch chunks of hot keys.
    hot_rows_df = bucketed.where(F.col("_is_hot"))
    chunk_aggs = [F.sum(f"_r_{name}").alias(f"_tot_{name}") for name in running]
    chunk_aggs += [F.max(f"_m_{name}").alias(f"_max_{name}") for name in preceding_max]
    if following:
        first = F.min(
            F.struct(order_struct(order).alias("o"), *[F.col(f"_f_{n}").alias(n) for n in following])
        ).alias("_first")
        chunk_aggs.append(first)
    if not chunk_aggs:
        chunk_aggs.append(F.count(F.lit(1)).alias("_rows"))
    chunks = hot_rows_df.groupBy(*keys, _BUCKET).agg(*chunk_aggs)
    wc = Window.partitionBy(*keys).orderBy(_BUCKET)
    stitch_cols = [*keys, _BUCKET]
    for name in running:
        chunks = chunks.withColumn(
            f"_off_{name}", F.sum(f"_tot_{name}").over(wc.rowsBetween(Window.unboundedPreceding, -1))
        )
        stitch_cols.append(f"_off_{name}")
    for name in preceding_max:
        chunks = chunks.withColumn(
            f"_pmax_{name}", F.max(f"_max_{name}").over(wc.rowsBetween(Window.unboundedPreceding, -1))
        )
        stitch_cols.append(f"_pmax_{name}")
    if following:
        chunks = chunks.withColumn("_next_first", F.lead("_first").over(wc))
        stitch_cols.append("_next_first")
    chunks = chunks.select(*stitch_cols)

    out = scanned.join(F.broadcast(chunks), on=[*keys, _BUCKET], how="left")
    for name in running:
        out = out.withColumn(name, F.col(f"_local_{name}") + F.coalesce(F.col(f"_off_{name}"), F.lit(0)))
    for name in following:
        out = out.withColumn(
            name,
            F.when(F.col("_last_in_chunk"), F.col(f"_next_first.{name}")).otherwise(F.col(f"_lnext_{name}")),
        )
    for name in preceding_max:
        out = out.withColumn(name, F.greatest(F.col(f"_lmax_{name}"), F.col(f"_pmax_{name}")))
    keep = list(df.columns) + list(running) + list(following) + list(preceding_max)
    return out.select(*keep)


def plain_ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[SortTerm],
    running: dict[str, Column] | None = None,
    following: dict[str, Column] | None = None,
    preceding_max: dict[str, Column] | None = None,
) -> DataFrame:
    """The same result with one window per key, for small inputs and as a test baseline."""
    w = Window.partitionBy(*keys).orderBy(*[t.sort_expr() for t in order])
    out = df
    for name, expr in (preceding_max or {}).items():
        out = out.withColumn(name, F.max(expr).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    for name, expr in (running or {}).items():
        out = out.withColumn(name, F.sum(expr).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    for name, expr in (following or {}).items():
        out = out.withColumn(name, F.lead(expr).over(w))
    return out


def day_number(c: Column) -> Column:
    """Days since 1970-01-01 of a date, as a long (for split values and descending terms)."""
    return F.unix_date(c.cast(T.DateType())).cast("long")
