"""Tables replaced by publishing a complete new version.

A versioned table is a folder of numbered versions (``version-000001``, ...). A new
version is written beside the old ones and marked with a commit file as the last step;
readers take the newest marked version. Versions with Spark's own ``_SUCCESS`` file count as
marked too, but nothing depends on it, as clusters may switch it off.
So readers never see a half-written table, and the previous version stays readable
until the new one is complete. A version is never rewritten in place, which also makes
it safe to compute the new content from the current one.

A table too large to rewrite is kept in buckets, each a range of its integer key. A version then
holds new files for the buckets that changed, and a list of where every bucket's current files
are: those of other buckets stay in the versions that wrote them. Keys that are handed out in order
and change while they are young touch few buckets. Whoever deletes old versions must keep the files
that the newest list names.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITTED = "_COMMITTED"
_VERSION = re.compile(r"^version-(\d{6,})$")
_BUCKETS = "_BUCKETS"
_BUCKET = "_bucket"
# Rows that a bucket holds at first, and the least and greatest number of buckets.
BUCKET_ROWS = 5_000_000
BUCKET_COUNTS = (16, 10_000)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, bool]]:
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            done = any(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), mark)) for mark in (_COMMITTED, "_SUCCESS"))
            found.append((int(m.group(1)), status.getPath().toString(), done))
    return sorted(found)


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version, or None."""
    complete = [p for _, p, done in _versions(spark, table_dir) if done]
    return complete[-1] if complete else None


def _next_path(spark: SparkSession, table_dir: str) -> str:
    numbers = [n for n, _, _ in _versions(spark, table_dir)]
    return f"{table_dir.rstrip('/')}/version-{max(numbers, default=0) + 1:06d}"


def _commit(spark: SparkSession, path: str) -> str:
    fs, mark = _fs(spark, f"{path}/{_COMMITTED}")
    fs.create(mark).close()
    return path


def _buckets(spark: SparkSession, version: str | None) -> dict | None:
    """A version's list of buckets: `width` (keys of each) and `files` (bucket number -> folders in the table)."""
    if version is None:
        return None
    fs, path = _fs(spark, f"{version}/{_BUCKETS}")
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        listed = json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
    return {"width": listed["width"], "files": {int(number): folders for number, folders in listed["files"].items()}}


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """The newest complete version; an empty table of ``schema`` if nothing was ever published.

    Of a table in buckets, only those asked for can be read. A table with versions of which none
    is complete is an error, not an empty table.
    """
    path = latest_version(spark, table_dir)
    if path is None:
        if _versions(spark, table_dir):
            raise RuntimeError(f"no version in {table_dir} is complete")
        return spark.createDataFrame([], schema)
    return read_version(spark, path, schema, buckets)


def read_version(spark: SparkSession, path: str, schema: T.StructType, buckets: Iterable[int] | None = None) -> DataFrame:
    """One complete version of a table, or some buckets of it."""
    table_dir = path.rsplit("/", 1)[0]
    listed = _buckets(spark, path)
    if listed is None:
        return spark.read.schema(schema).parquet(path)
    wanted = listed["files"].keys() if buckets is None else listed["files"].keys() & set(buckets)
    folders = [f"{table_dir}/{folder}" for number in sorted(wanted) for folder in listed["files"][number]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def bucket_files(spark: SparkSession, table_dir: str) -> dict[int, list[str]]:
    """Where the current files of every bucket are, by bucket number."""
    listed = _buckets(spark, latest_version(spark, table_dir))
    return listed["files"] if listed else {}


def _bucket_of(key: str, width: int) -> Column:
    """The bucket of a key; rows without a key share bucket -1."""
    return F.coalesce(F.expr(f"(`{key}` - pmod(`{key}`, {width}L)) div {width}L"), F.lit(-1))


def bucket_width(rows: DataFrame, key: str) -> int:
    """Keys of a bucket for a table that begins with about these rows.

    The middle four fifths of the different keys decide, so neither a stray key nor one with a
    large share of the rows widens the buckets.
    """
    keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    n, ends = keys.agg(F.sum("n"), F.percentile_approx(key, [0.1, 0.9])).first()
    buckets = min(max((n or 0) // BUCKET_ROWS, BUCKET_COUNTS[0]), BUCKET_COUNTS[1])
    return int((ends[1] - ends[0]) / 0.8 / buckets) + 1 if ends else 1


def touched_buckets(rows: DataFrame, table_dir: str, key: str, base: str | None = None) -> list[int]:
    """The buckets that the keys of some rows belong to; at most as many as the table has, and new ones.

    ``base`` is the version that counts, by default the newest.
    """
    listed = _buckets(rows.sparkSession, base or latest_version(rows.sparkSession, table_dir))
    found = rows.select(_bucket_of(key, listed["width"]).alias(_BUCKET)).distinct()
    return [row[0] for row in found.collect()]


def publish_buckets(
    df: DataFrame,
    table_dir: str,
    schema: T.StructType,
    key: str,
    width: int | None = None,
    replaced: Iterable[int] | None = None,
    base: str | None = None,
    complete: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Publish a version of a table in buckets and return its path.

    ``df`` is the whole table, with ``width`` keys to a bucket, or the new content of the buckets
    ``replaced`` of the version ``base`` (by default the newest). All other buckets keep their files.
    A bucket with many rows of one key is written by several tasks. ``complete`` adds columns that
    follow from the others in a row; it is applied after the shuffle, which then need not carry them.
    """
    spark = df.sparkSession
    current = _buckets(spark, base or latest_version(spark, table_dir)) if replaced is not None else None
    width = current["width"] if current else width
    path = _next_path(spark, table_dir)
    if complete:
        files = _write_by_key(df, path, key, width, lambda rows: complete(rows).to(schema))
    else:
        files = _write_by_key(df.to(schema), path, key, width)
    if current:
        replaced = set(replaced)
        if files.keys() - replaced:
            raise ValueError(f"rows belong to buckets that are not replaced: {sorted(files.keys() - replaced)[:10]}")
        files |= {number: folders for number, folders in current["files"].items() if number not in replaced}
    _write_buckets(spark, path, {"width": width, "files": files})
    return _commit(spark, path)


def _write_by_key(
    df: DataFrame, path: str, key: str, width: int, complete: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> dict[int, list[str]]:
    """Write rows in buckets; returns the folder of every bucket that has some."""
    dealt = df.withColumn(_BUCKET, _bucket_of(key, width)).hint("rebalance", F.col(_BUCKET))
    rows = complete(dealt.drop(_BUCKET)).withColumn(_BUCKET, _bucket_of(key, width))
    # Spark's own mark would declare the version complete before its list of buckets is there.
    writer = rows.sortWithinPartitions(_BUCKET, key).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.mode("errorifexists").partitionBy(_BUCKET).parquet(path)
    fs, root = _fs(df.sparkSession, path)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    version = path.rsplit("/", 1)[1]
    return {int(name.split("=")[1]): [f"{version}/{name}"] for name in names if name.startswith(f"{_BUCKET}=")}


def _write_buckets(spark: SparkSession, path: str, listed: dict) -> None:
    fs, file = _fs(spark, f"{path}/{_BUCKETS}")
    out = fs.create(file)
    try:
        out.write(bytearray(json.dumps(listed).encode()))
    finally:
        out.close()


def append(
    df: DataFrame, table_dir: str, schema: T.StructType, base: str | None = None, key: str | None = None, width: int = 1
) -> str:
    """Publish a version that adds rows to the version ``base`` (by default the newest) and return its path.

    The new version holds files for the new rows only, and a list of those it adds them to. With
    ``key``, the table is kept in buckets of ``width`` keys, to which the rows are added.
    """
    spark = df.sparkSession
    base = base or latest_version(spark, table_dir)
    listed = _buckets(spark, base) or {"width": width if key else None, "files": {0: [base.rsplit("/", 1)[1]]} if base else {}}
    if (listed["width"] is None) != (key is None):
        raise ValueError(f"{table_dir} is {'not ' if key else ''}kept by key")
    path = _next_path(spark, table_dir)
    if key:
        added = _write_by_key(df.to(schema), path, key, listed["width"])
    else:
        added = {0: [f"{path.rsplit('/', 1)[1]}/rows"]}
        df.to(schema).write.mode("errorifexists").parquet(f"{path}/rows")
    files = {number: listed["files"].get(number, []) + added.get(number, []) for number in listed["files"].keys() | added.keys()}
    _write_buckets(spark, path, {"width": listed["width"], "files": files})
    return _commit(spark, path)


def name_latest(spark: SparkSession, name: str, table_dir: str) -> None:
    """Give the newest complete version a name in the catalog, in place of the version it had before.

    Whoever reads the table by its name finds the old rows until this call, and the new ones after it.
    """
    path = latest_version(spark, table_dir)
    if path is None or _buckets(spark, path) is not None:
        raise ValueError(f"{table_dir} has no complete version that a single folder holds")
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{path}`")


def publish(df: DataFrame, table_dir: str, schema: T.StructType | None = None) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    spark = df.sparkSession
    path = _next_path(spark, table_dir)
    out = df.to(schema) if schema is not None else df
    out.write.mode("errorifexists").parquet(path)
    return _commit(spark, path)


def add_unseen(df: DataFrame, table_dir: str) -> int:
    """Keep a table of distinct rows: add only rows that it lacks; returns their number.

    Repeating a load or a micro-batch therefore changes nothing.
    """
    spark = df.sparkSession
    known = df.limit(0) if latest_version(spark, table_dir) is None else read_latest(spark, table_dir, df.schema)
    new = df.subtract(known).checkpoint(eager=True)
    n = new.count()
    if n:
        append(new, table_dir, df.schema)
    return n
