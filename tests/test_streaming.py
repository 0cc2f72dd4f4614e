"""Streaming jobs give the batch result however the stream is cut, and
resume from their checkpoint without losing or repeating records."""

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.plans import feed, loads, paging
from tenderlake.plans.batches import read_store
from tenderlake.streaming import feed_stream, hourly_counts, response_stream
from tests.conftest import data_root
from tests.plans import shuffles_of

DATA = f"{data_root()}/sf0.001"


def split_into_files(spark, df, folder, parts, order):
    """Land ``df`` as ``parts`` files in landing order (oldest file first)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        os.utime(f"{folder}/part-{i:03d}", (i, i))
    return df.schema


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_stream_matches_batch_load_however_cut(spark, scratch):
    feed_rows = feed.read_feed(spark, DATA)
    schema = split_into_files(spark, feed_rows, f"{scratch}/in", 4, ["landed_at", "record_seq"])
    base = read_store(spark, DATA)
    results = []
    for per_trigger in (1, 4):
        root = f"{scratch}/out{per_trigger}"
        sink = feed_stream.run_feed_stream(spark, f"{scratch}/in", schema, root, f"{root}/ckpt", base,
                                           file_glob="*.parquet", max_files_per_trigger=per_trigger)
        results.append(rows(sink.current()))
        assert len(sink.table.snapshots()) == min(2, 4 // per_trigger)
    expected = rows(loads.load_feed_window(spark, DATA, "1900-01-01", "2999-12-31",
                                           location=f"{scratch}/batch").table)
    assert results[0] == results[1] == expected


def test_feed_stream_restart_neither_loses_nor_repeats(spark, scratch):
    feed_rows = feed.read_feed(spark, DATA)
    schema = split_into_files(spark, feed_rows, f"{scratch}/all", 2, ["landed_at", "record_seq"])
    os.makedirs(f"{scratch}/in")
    os.rename(f"{scratch}/all/part-001", f"{scratch}/in/part-001")
    root, base = f"{scratch}/out", read_store(spark, DATA)
    feed_stream.run_feed_stream(spark, f"{scratch}/in", schema, root, f"{root}/ckpt", base, file_glob="*.parquet")
    os.rename(f"{scratch}/all/part-002", f"{scratch}/in/part-002")
    sink = feed_stream.run_feed_stream(spark, f"{scratch}/in", schema, root, f"{root}/ckpt", base, file_glob="*.parquet")
    expected = rows(loads.load_feed_window(spark, DATA, "1900-01-01", "2999-12-31",
                                           location=f"{scratch}/batch").table)
    assert rows(sink.current()) == expected
    before = sink.table.snapshots()
    sink.apply(spark.read.parquet(f"{scratch}/in/part-002"), 1)
    assert sink.table.snapshots() == before and rows(sink.current()) == expected
    rejected = sink.rejected(spark)
    assert rejected.count() == rejected.select("record_seq").distinct().count()


def test_response_stream_matches_batch_records(spark, scratch):
    responses = paging.read_responses(spark, DATA)
    schema = split_into_files(spark, responses, f"{scratch}/in", 5, ["fetched_at", "scan_id", "page", "attempt"])
    root = f"{scratch}/out"
    sink = response_stream.run_response_stream(spark, f"{scratch}/in", schema, root, f"{root}/ckpt",
                                               file_glob="*.parquet", max_files_per_trigger=1)
    assert rows(sink.current(spark)) == rows(paging.explode_records(spark, DATA))


def test_hourly_counts_match_validation_summary(spark, scratch):
    feed_rows = feed.read_feed(spark, DATA)
    schema = split_into_files(spark, feed_rows, f"{scratch}/in", 3, ["landed_at", "record_seq"])
    root = f"{scratch}/out"
    hourly_counts.run_hourly_counts(spark, f"{scratch}/in", schema, f"{root}/counts", f"{root}/ckpt",
                                    file_glob="*.parquet", max_files_per_trigger=1)
    streamed = hourly_counts.latest_counts(spark, f"{root}/counts")
    assert rows(streamed) == rows(hourly_counts.hourly_counts(feed_rows))
    total = streamed.agg(F.sum("valid"), F.sum("invalid")).first()
    summary = feed.validation_summary(spark, DATA).first()
    assert (total[0], total[1]) == (summary["valid"], summary["invalid"])


def test_copies_rejected_and_late_records_of_a_stream(spark, scratch, monkeypatch):
    judged = []
    monkeypatch.setattr(feed_stream, "materialize", lambda df, job, real=feed_stream.materialize: judged.append(df) or real(df, job))

    def landed(*records):
        rows = [(seq, "s", dt.datetime(2024, 5, day), json.dumps(record)) for seq, day, record in records]
        return spark.createDataFrame(rows, "record_seq long, scan_id string, landed_at timestamp_ntz, raw_json string")

    base = spark.createDataFrame([("a", "kept")], "id string, notes string")
    sink = feed_stream.FeedStreamSink(scratch, base.select(*[F.col(f.name) if f.name in base.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                                             for f in S.STORE_SCHEMA.fields]))
    first = [(1, 2, {"id": "a", "objeto": "one"}), (2, 3, {"id": "a", "objeto": "two"}), (3, 3, {"id": None}), (4, 3, {"id": "  ", "objeto": "none"})]
    sink.apply(landed(*first, *first), 0)
    sink.apply(landed((5, 1, {"id": "a", "objeto": "late"}), first[0]), 1)
    assert len(sink.table.snapshots()) == 1
    sink.apply(landed((6, 1, {"id": "b", "objeto": "new"}), (7, 1, {"id": "a", "objeto": "late"})), 2)
    assert sorted((r.id, r.objeto, r.notes) for r in sink.current().collect()) == [("a", "two", "kept"), ("b", "new", None)]
    assert 3 in (found := [r.record_seq for r in sink.rejected(spark).collect()]) and len(found) == len(set(found))
    assert [shuffles_of(df) for df in judged] == [0, 0, 0]
