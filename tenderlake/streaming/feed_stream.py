"""Keep the contract table current from the record feed read as a stream.

Each micro-batch normalizes and judges its records, writes the rejected ones
to a quarantine folder and upserts the valid ones into the table. Beside each
row the table holds the landing order of the record that wrote it, and only a
record that landed later overwrites it. So the result does not depend on how
the stream is cut, a late or repeated record is harmless, and an epoch
replayed after a restart changes nothing.

A micro-batch that changes the table writes it anew as a complete snapshot;
the interval between micro-batches should suit the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake import schema as S
from tenderlake.operators import normalize as N
from tenderlake.operators import upsert as U
from tenderlake.plans.batches import read_store
from tenderlake.plans.feed import QUARANTINE_COLUMNS
from tenderlake.session import materialize, new_output_dir, prepare
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.tables import FEED_RECORDS, read_table, table_files
from tenderlake.streaming.epochs import read_epochs, write_epoch

ORDER = ("landed_at", "record_seq")
TABLE_SCHEMA = T.StructType(
    S.STORE_SCHEMA.fields
    + [T.StructField("landed_at", T.TimestampNTZType()), T.StructField("record_seq", T.LongType())]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("record_seq", T.LongType()), T.StructField("scan_id", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("raw_json", T.StringType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
])


class FeedStreamSink:
    """The contract table that a feed stream keeps, and its quarantine, under
    ``root``. The table starts from ``base``, whose rows any record overwrites."""

    def __init__(self, root: str, base: DataFrame):
        self.root = root.rstrip("/")
        self.quarantine = f"{self.root}/quarantine"
        no_order = [F.lit(None).cast(TABLE_SCHEMA[name].dataType).alias(name) for name in ORDER]
        self.table = KeyedTable(base.sparkSession, f"{self.root}/table", TABLE_SCHEMA, base=base.select("*", *no_order))

    def apply(self, batch: DataFrame, epoch: int) -> None:
        """Process one micro-batch (idempotent for a given epoch)."""
        judged = materialize(
            N.normalize(batch).select(*S.FIELD_NAMES, "scan_id", "landed_at", "record_seq",
                                      F.when(~F.col(N.VALID), F.col("raw_json")).alias("raw_json"), N.ERRORS, N.VALID),
            "feed_stream",
        )
        rejected = N.dedupe_by(judged.filter(~F.col(N.VALID)).select(*QUARANTINE_COLUMNS), "record_seq")
        write_epoch(rejected, self.quarantine, epoch)
        # Copies of a valid record fall away with its contract's other operations.
        operations = U.keyed_operations(N.valid_only(judged)).select(*S.FIELD_NAMES, *ORDER)
        current = self.table.current()
        written = current.select(S.KEY, F.struct(*ORDER).alias("written"))
        last_orders = U.collapse_last(operations.select(S.KEY, *ORDER), ORDER)
        changes = last_orders.join(written, S.KEY, "left").filter(U.is_later(F.struct(*ORDER), F.col("written"), ORDER))
        if not changes.isEmpty():
            last = U.collapse_last(operations, ORDER)
            self.table.write(U.apply_last(current, last, fields=(*S.VALUE_FIELDS, *ORDER), order=ORDER))
            self.table.drop_superseded()

    def current(self) -> DataFrame:
        """The contract table after the last micro-batch."""
        return self.table.current().select(*S.STORE_COLUMNS)

    def rejected(self, spark: SparkSession) -> DataFrame:
        return read_epochs(spark, self.quarantine, QUARANTINE_SCHEMA)


def stream_reader(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None):
    """A Parquet stream over the files under ``folder``, at any depth
    (optionally only those matching ``file_glob``), oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_feed_stream(spark: SparkSession, folder: str, schema: T.StructType, root: str, checkpoint: str, base: DataFrame,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None) -> FeedStreamSink:
    """Read the feed files in ``folder`` as a stream until nothing is left,
    applying each micro-batch to the table at ``root``, which starts from ``base``. A restart with the
    same ``checkpoint`` resumes after the last committed micro-batch."""
    prepare(spark)
    sink = FeedStreamSink(root, base)
    query = (
        stream_reader(spark, folder, schema, file_glob, max_files_per_trigger).writeStream.foreachBatch(sink.apply)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return sink


def stream_feed_into_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The contract table kept current by streaming the whole landed feed."""
    out = root or new_output_dir(spark, "feed_stream")
    schema = read_table(spark, data_dir, FEED_RECORDS).schema
    folder, file_glob = table_files(spark, data_dir, FEED_RECORDS)
    sink = run_feed_stream(spark, folder, schema, out, f"{out}/_checkpoint", read_store(spark, data_dir), file_glob=file_glob)
    return sink.current()
