"""Structured Streaming jobs over the change log.

The change log is read as a growing set of Parquet files. Each job keeps a table current
with ``foreachBatch``: every micro-batch is merged into the newest complete version of
the table and published as the next version (see :mod:`chronoledger.sources.versioned`), in
which only the buckets that it touches have new files.
Progress is checkpointed, so a restarted query resumes after the last committed batch,
and every merge is idempotent, so a replayed batch changes nothing.

No watermark is used: late rows are never dropped, they are merged where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import history as H
from ..operators import lifecycle as LC
from ..operators.sizing import at_most
from ..operators.sequence import order_struct
from ..schemas import LOG_COLS, ORDER_DATA, ORDER_DATA_CHANGES, ORDER_DATA_HIST
from ..session import work_path
from ..sources import versioned
from ..sources.tables import load, table_path

RATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("operation_cd", T.StringType()),
        T.StructField("changes", T.LongType()),
    ]
)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log at ``path`` (a folder of files, or one file) as a stream."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    source = path
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        # a glob that matches exactly this file lets the file source follow it
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(ORDER_DATA_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# --- chained order history -----------------------------------------------------------


def history_batch_handler(hist_dir: str, initial: DataFrame | None, rejected_dir: str | None = None):
    """A ``foreachBatch`` function merging log rows into the chained history at ``hist_dir``."""

    def publish(versions: DataFrame, table_dir: str, **buckets) -> None:
        short = versions.select(*LOG_COLS, "valid_to_dttm")
        versioned.publish_buckets(short, table_dir, ORDER_DATA_HIST, H.KEY, complete=H.whole_versions, **buckets)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if versioned.latest_version(spark, hist_dir) is None:
            # seed: the chained history of the starting table becomes the first version
            known = initial if initial is not None else spark.createDataFrame([], ORDER_DATA_HIST)
            width = versioned.bucket_width(H.raw_keys(known, batch), H.KEY)
            publish(H.chained_history(known), hist_dir, width=width)
        # the batch and its stage are read several times (checks, merge): keep them cached;
        # lost blocks are recomputed from the source files
        rows = H.log_rows(batch).persist()
        stage = None
        try:
            valid, rejected = H.split_rejected(rows)
            if rejected_dir:
                versioned.add_unseen(rejected, rejected_dir)
            touched = versioned.touched_buckets(valid, hist_dir, H.KEY)
            current = versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST, touched)
            stage = H.unseen_batch_changes(valid, current).persist()
            if stage.isEmpty():
                return
            touched = versioned.touched_buckets(stage, hist_dir, H.KEY)
            current = versioned.read_latest(spark, hist_dir, ORDER_DATA_HIST, touched)
            publish(H.merge_chained(current, stage, unseen=True), hist_dir, replaced=touched)
        finally:
            if stage is not None:
                stage.unpersist()
            rows.unpersist()

    return handle


def stream_history(log_stream: DataFrame, hist_dir: str, checkpoint: str, initial: DataFrame | None = None,
                   rejected_dir: str | None = None, available_now: bool = True, processing_time: str | None = None):
    """Start a query keeping the chained history at ``hist_dir`` current from ``log_stream``.

    ``initial`` is an existing history (any merge rule) whose changes seed the first
    version. Each micro-batch stages the rows the history has not seen and re-chains only
    the keys they touch.
    """
    handler = history_batch_handler(hist_dir, initial, rejected_dir)
    return _run(log_stream, handler, checkpoint, available_now, processing_time)


def order_history_stream(spark: SparkSession, d: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the whole change log as a stream into the chained history; return the result."""
    out = out_dir or work_path(spark, "order_history_stream", fresh=True)
    stream = read_log_stream(spark, table_path(d, "order_data_changes"), max_files_per_trigger)
    q = stream_history(stream, f"{out}/order_data_hist", f"{out}/_checkpoint", initial=load(spark, d, "order_data_hist"),
                       rejected_dir=f"{out}/rejected")
    q.awaitTermination()
    return versioned.read_latest(spark, f"{out}/order_data_hist", ORDER_DATA_HIST)


# --- current orders ------------------------------------------------------------------


def last_changes_stream(log_stream: DataFrame) -> DataFrame:
    """Each order's last change so far, as a streaming aggregation.

    The per-key maximum over a struct of the capture order and the row lives in Spark's
    checkpointed state store. Deletes stay in the state as tombstones, a late row wins
    only if it sorts last for its key, and replayed rows cannot change a maximum. In
    update mode each micro-batch emits the keys it touched.
    """
    packed = F.struct(order_struct(H.capture_order()).alias("o"), *[F.col(c) for c in LOG_COLS])
    return (
        log_stream.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(packed).alias("_last"))
        .select(*[F.col(f"_last.{c}").alias(c) for c in LOG_COLS])
    )


def current_orders_upsert(table_dir: str):
    """A ``foreachBatch`` function upserting emitted last changes into the current-orders table.

    Touched keys are replaced by their last change, and removed when it is a delete.
    """

    def handle(updates: DataFrame, epoch_id: int) -> None:
        spark = updates.sparkSession
        changed = updates.persist()
        try:
            if changed.isEmpty():
                return
            if versioned.latest_version(spark, table_dir) is None:
                width = versioned.bucket_width(changed, H.KEY)
                versioned.publish_buckets(H.live_orders(changed), table_dir, ORDER_DATA, H.KEY, width)
                return
            touched = versioned.touched_buckets(changed, table_dir, H.KEY)
            current = versioned.read_latest(spark, table_dir, ORDER_DATA, touched)
            keys = changed.select("order_id")
            if at_most(changed):  # a small batch's keys are probed against the table in place
                keys = F.broadcast(keys)
            kept = current.join(keys, "order_id", "left_anti")
            versioned.publish_buckets(kept.unionByName(H.live_orders(changed)), table_dir, ORDER_DATA, H.KEY, replaced=touched)
        finally:
            changed.unpersist()

    return handle


def stream_current_orders(log_stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None):
    """Start a query keeping the current-orders table at ``table_dir`` up to date."""
    writer = (
        last_changes_stream(log_stream).writeStream.outputMode("update")
        .foreachBatch(current_orders_upsert(table_dir))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_orders_stream(spark: SparkSession, d: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the whole change log as a stream into the current-orders table; return it."""
    out = out_dir or work_path(spark, "current_orders_stream", fresh=True)
    stream = read_log_stream(spark, table_path(d, "order_data_changes"), max_files_per_trigger)
    stream_current_orders(stream, f"{out}/current_orders", f"{out}/_checkpoint").awaitTermination()
    return versioned.read_latest(spark, f"{out}/current_orders", ORDER_DATA)


# --- change rate ---------------------------------------------------------------------


def rate_handler(table_dir: str):
    """A ``foreachBatch`` function upserting updated window counts into ``table_dir``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        current = versioned.read_latest(spark, table_dir, RATE)
        keys = ["window_start", "operation_cd"]
        updated = batch.select(*RATE.names).persist()
        try:
            probe = F.broadcast(updated) if at_most(updated) else updated
            kept = current.join(probe.select(*keys), [current[k].eqNullSafe(probe[k]) for k in keys], "left_anti")
            versioned.publish(kept.unionByName(updated), table_dir, RATE)
        finally:
            updated.unpersist()

    return handle


def change_rate_counts(log_stream: DataFrame, minutes: int = 10) -> DataFrame:
    """Streaming window counts per operation (state kept per window; no watermark)."""
    return LC.change_rate(log_stream, minutes)


def change_rate_stream(spark: SparkSession, d: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """10-minute change counts kept current from the log stream; late rows count in their window."""
    out = out_dir or work_path(spark, "change_rate_stream", fresh=True)
    stream = read_log_stream(spark, table_path(d, "order_data_changes"), max_files_per_trigger)
    counts = change_rate_counts(stream)
    q = (
        counts.writeStream.outputMode("update")
        .foreachBatch(rate_handler(f"{out}/change_rate"))
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return versioned.read_latest(spark, f"{out}/change_rate", RATE)
