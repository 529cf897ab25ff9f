"""Declared constraints checked before a write.

Parquet tables cannot declare NOT NULL columns or keys, so a sink checks them: one
aggregation pass counts violations per check, and the write is refused when any count
is non-zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A table breaks one of its declared constraints."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        bad = ", ".join(f"{k}={v}" for k, v in counts.items() if v)
        super().__init__(f"constraint violations: {bad}")


def constraint_violations(
    df: DataFrame,
    not_null: list[str] = (),
    allowed: dict[str, list[str]] | None = None,
    key: list[str] | None = None,
    key_name: str = "key_unique",
    key_skip_nulls: list[str] | None = None,
) -> DataFrame:
    """Violation counts as rows ``(check_name, violations)``.

    * ``<col>_not_null``: rows where the column is NULL;
    * ``<col>_valid``: rows whose non-null value is not one of ``allowed[col]`` (exact);
    * ``key_name``: distinct key values occurring on more than one row; rows with a NULL
      in ``key_skip_nulls`` are left out of the key check.
    """
    spark = df.sparkSession
    checks = []
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{c}_not_null") for c in not_null]
    for c, values in (allowed or {}).items():
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"{c}_valid"))
    names = [f"{c}_not_null" for c in not_null] + [f"{c}_valid" for c in (allowed or {})]
    if aggs:
        row_checks = df.agg(*aggs)
        checks.append(
            row_checks.select(
                F.explode(
                    F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names])
                ).alias("c")
            ).select("c.*")
        )
    if key:
        keyed = df
        for c in key_skip_nulls or []:
            keyed = keyed.where(F.col(c).isNotNull())
        repeated = keyed.groupBy(*key).count().where(F.col("count") > 1)
        checks.append(repeated.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
            F.lit(key_name).alias("check_name"), "violations"))
    if not checks:
        return spark.createDataFrame([], "check_name string, violations long")
    return reduce(DataFrame.unionByName, checks)


def assert_no_violations(checks: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` if any count is non-zero (the result is a few rows)."""
    counts = {r["check_name"]: int(r["violations"]) for r in checks.collect()}
    if any(counts.values()):
        raise ConstraintViolation(counts)


def write_checked(df: DataFrame, checks: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` only when every constraint count is zero."""
    assert_no_violations(checks)
    df.write.mode("append").parquet(path)
