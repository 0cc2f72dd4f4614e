"""Valid and invalid record counts per landing hour, from the feed as a
stream.

Each record is judged by the same normalization as the batch jobs. A record
landed twice is counted once: a micro-batch leaves out the records whose numbers
are in a stored table of those already counted, and adds its own. Record numbers
grow with landing, so only the part of that table is read that lies within the
numbers of the micro-batch. No state is kept in memory, no row is dropped as
late, and the counts do not depend on how the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake.operators import normalize as N
from tenderlake.session import materialize, new_output_dir, prepare
from tenderlake.sources.tables import FEED_RECORDS, read_table, table_files
from tenderlake.streaming.epochs import read_epochs, write_epoch
from tenderlake.streaming.feed_stream import stream_reader

COUNTS_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampNTZType()), T.StructField("valid", T.LongType()),
    T.StructField("invalid", T.LongType()),
])


RECORD_SCHEMA = T.StructType([
    T.StructField("record_seq", T.LongType()), T.StructField("hour", T.TimestampNTZType()), T.StructField("valid", T.BooleanType()),
])


def judged_hours(feed: DataFrame) -> DataFrame:
    """Each distinct record's number, landing hour and whether it is valid."""
    judged = N.normalize(feed.select("record_seq", "raw_json", "landed_at")).select(
        "record_seq", F.expr("landed_at - make_dt_interval(0, 0, minute(landed_at), extract(second from landed_at))").alias("hour"), F.col(N.VALID).alias("valid"))
    return N.dedupe_by(judged, "record_seq")


def count_hours(records: DataFrame) -> DataFrame:
    return records.groupBy("hour").agg(
        F.count_if("valid").cast("bigint").alias("valid"), F.count_if(~F.col("valid")).cast("bigint").alias("invalid"))


def hourly_counts(feed: DataFrame) -> DataFrame:
    """Per landing hour, valid and invalid distinct records of a batch."""
    return count_hours(judged_hours(feed))


def _count_new(root: str, batch: DataFrame, epoch: int) -> None:
    """Store the records of a micro-batch that no other epoch has counted, then
    their counts. A replayed epoch replaces what it wrote before."""
    spark = batch.sparkSession
    judged = materialize(judged_hours(batch), "hourly_records")
    least, most = judged.agg(F.min("record_seq"), F.max("record_seq")).first()
    if least is None:
        return
    counted = read_epochs(spark, f"{root}/records", RECORD_SCHEMA, with_epoch=True).where(F.col("record_seq").between(least, most) & (F.col("epoch") != epoch))
    new = materialize(judged.join(counted, "record_seq", "left_anti"), "hourly_new")
    write_epoch(new.sortWithinPartitions("record_seq"), f"{root}/records", epoch)
    write_epoch(count_hours(new).coalesce(1), f"{root}/hours", epoch)


def run_hourly_counts(spark: SparkSession, folder: str, schema: T.StructType, root: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None) -> str:
    """Stream the feed files in ``folder`` until nothing is left; each
    micro-batch adds the counts of its new records under ``root``. Returns
    ``root``."""
    prepare(spark)
    query = (
        stream_reader(spark, folder, schema, file_glob, max_files_per_trigger).writeStream
        .foreachBatch(lambda batch, epoch: _count_new(root, batch, epoch))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return root


def latest_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts of all micro-batches so far."""
    return read_epochs(spark, f"{root}/hours", COUNTS_SCHEMA).groupBy("hour").agg(F.sum("valid").alias("valid"), F.sum("invalid").alias("invalid"))


def stream_validation_counts_by_landing_hour(spark: SparkSession, data_dir: str, root: str | None = None
                                             ) -> DataFrame:
    """Valid and invalid record counts per landing hour over the whole feed
    read as a stream."""
    out = root or new_output_dir(spark, "hourly_counts")
    schema = read_table(spark, data_dir, FEED_RECORDS).schema
    folder, file_glob = table_files(spark, data_dir, FEED_RECORDS)
    run_hourly_counts(spark, folder, schema, f"{out}/counts", f"{out}/_checkpoint", file_glob=file_glob)
    return latest_counts(spark, f"{out}/counts")
