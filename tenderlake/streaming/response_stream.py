"""Emit the records of counted pages as landed responses arrive as a stream.

Whether a page counts depends on pages that may arrive later (an error or an
empty page before it, page 1's declared total). A micro-batch therefore decodes
only the pages it brings: it writes what the page walk needs to know of each
(outcome, record count, declared total) and the records. Where scans stop is
worked out from these facts, a small row per page, whenever the records are
read. The work of a micro-batch follows its own size, the result equals a
batch computation over all responses however the stream was cut, and a
replayed epoch rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake import schema as S
from tenderlake.operators import paging as P
from tenderlake.session import new_output_dir, prepare
from tenderlake.sources.tables import API_RESPONSES, read_table, table_files
from tenderlake.streaming.epochs import read_epochs, write_epoch
from tenderlake.streaming.feed_stream import stream_reader

RECORD_SCHEMA = T.StructType([
    T.StructField("scan_id", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()), T.StructField("record_json", T.StringType()),
])
PAGE_SCHEMA = T.StructType([
    T.StructField("scan_id", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("outcome", T.StringType()), T.StructField("declared_total", T.IntegerType()),
])


class ResponseStreamSink:
    """The pages seen so far and their records, by epoch, under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pages = f"{self.root}/pages"
        self.records = f"{self.root}/records"

    def apply(self, batch: DataFrame, epoch: int) -> None:
        decoded = P.decode_pages(P.latest_responses(batch.select(*S.RESPONSE_COLUMNS)))
        write_epoch(decoded.select(*[F.col(f.name).cast(f.dataType) for f in PAGE_SCHEMA.fields]), self.pages, epoch)
        write_epoch(P.explode_items(decoded), self.records, epoch)

    def current(self, spark: SparkSession) -> DataFrame:
        """The records of counted pages, each page as fetched last."""
        seen = read_epochs(spark, self.pages, PAGE_SCHEMA, with_epoch=True)
        fetched = F.struct("fetched_at", "attempt", "epoch")
        latest = seen.groupBy("scan_id", "page").agg(F.max_by(F.struct("outcome", "declared_total", "epoch"), fetched).alias("last")).select(
            "scan_id", "page", "last.*")
        counted = P.counted_responses(latest, P.truncate(latest)).select("scan_id", "page", "epoch")
        records = read_epochs(spark, self.records, RECORD_SCHEMA, with_epoch=True)
        return records.join(counted, ["scan_id", "page", "epoch"], "left_semi").select(*RECORD_SCHEMA.fieldNames())


def run_response_stream(spark: SparkSession, folder: str, schema: T.StructType, root: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int | None = None
                        ) -> ResponseStreamSink:
    prepare(spark)
    sink = ResponseStreamSink(root)
    query = (
        stream_reader(spark, folder, schema, file_glob, max_files_per_trigger).writeStream
        .foreachBatch(sink.apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return sink


def stream_decode_responses(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Records of counted pages, from the landed responses read as a stream."""
    out = root or new_output_dir(spark, "response_stream")
    schema = read_table(spark, data_dir, API_RESPONSES).select(*S.RESPONSE_COLUMNS).schema
    folder, file_glob = table_files(spark, data_dir, API_RESPONSES)
    sink = run_response_stream(spark, folder, schema, out, f"{out}/_checkpoint", file_glob=file_glob)
    return sink.current(spark)
