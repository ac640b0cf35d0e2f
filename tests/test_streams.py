"""Streaming jobs: final results equal their batch definitions, and a restart loses and repeats nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, rows_of_spark
from viewlens.model import LANDING_SCHEMA, LOG_SCHEMA
from viewlens.plans import landing, streams
from viewlens.sources.parts import read_parts, replace_parts, upsert
from viewlens.streaming import jobs, silences
from viewlens.streaming.sinks import run_to_end

CASES = {
    "stream_log_ingest": (streams.stream_log_ingest, streams.STREAM_LOG_INGEST_SQL),
    "stream_daily_summary": (streams.stream_daily_summary, streams.STREAM_DAILY_SUMMARY_SQL),
    "stream_profile": (streams.stream_profile, streams.STREAM_PROFILE_SQL),
    "stream_landing_hourly": (streams.stream_landing_hourly, streams.STREAM_LANDING_HOURLY_SQL),
    "stream_silence_alerts": (streams.stream_silence_alerts, streams.STREAM_SILENCE_ALERTS_SQL),
    "stream_dedup_ids": (streams.stream_dedup_ids, streams.STREAM_DEDUP_IDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_stream_final_result_matches_reference_sql(spark, name, scale, request):
    tables_dir = request.getfixturevalue(scale)
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def _landing_files(spark, tables_dir, folder):
    """Writes the log as one Parquet file per landing day, in landing order."""
    log = spark.read.parquet(os.path.join(tables_dir, "watch_log.parquet"))
    days = sorted(r[0] for r in log.select(F.to_date("landed_at")).distinct().collect())
    paths = []
    for i, day in enumerate(days):
        path = os.path.join(folder, f"part-{i:03d}")
        log.filter(F.to_date("landed_at") == F.lit(day)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize(
    "start,read",
    [
        (jobs.daily_summary_stream, jobs.streamed_daily_summary),
        (jobs.dedup_stream, jobs.streamed_first_arrivals),
        (jobs.profile_stream, None),
    ],
)
def test_restart_continues_without_loss_or_repeat(spark, small, tmp_path, start, read):
    staged = _landing_files(spark, small, str(tmp_path / "staged"))
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    half = len(staged) // 2
    for batch in (staged[:half], staged[half:]):
        for p in batch:
            os.rename(p, feed / os.path.basename(p))
        stream = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", 3).parquet(str(feed) + "/*")
        run_to_end(start(stream, paths))
    whole = jobs.StreamPaths(str(tmp_path / "whole"))
    run_to_end(start(spark.readStream.schema(LOG_SCHEMA).parquet(str(feed) + "/*"), whole))
    if read is None:

        def read(s, p):
            return jobs.streamed_profile(s, p, dt.date(2026, 7, 1))

    assert rows_of_spark(read(spark, paths)) == rows_of_spark(read(spark, whole))


def test_repeated_ids_are_written_once_however_many_batches_bring_them(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), jobs.StreamPaths(str(tmp_path / "job"))
    for hour in range(3):
        # Made-up records: "x" comes again in every batch.
        rows = [(i, None, None, None, None, "20260101.json", dt.datetime(2026, 1, 2, hour)) for i in ("x", f"y{hour}")]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        run_to_end(jobs.dedup_stream(spark.readStream.schema(LOG_SCHEMA).parquet(feed), paths))
    written = spark.read.parquet(paths.table("first_arrivals") + "/rows").collect()
    assert sorted((r["_id"], r["landed_at"].hour) for r in written) == [("x", 0), ("y0", 0), ("y1", 1), ("y2", 2)]


def test_a_replayed_batch_keeps_its_first_arrivals_and_no_state_holds_rows(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), jobs.StreamPaths(str(tmp_path / "job"))
    for hour in range(2):
        # Made-up records: "x" comes in both batches.
        rows = [(i, None, None, None, None, "20260101.json", dt.datetime(2026, 1, 2, hour)) for i in ("x", f"y{hour}")]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        query = jobs.dedup_stream(spark.readStream.schema(LOG_SCHEMA).parquet(feed), paths)
        run_to_end(query)
        assert not query.lastProgress["stateOperators"]
    # Without the record of its end, the last batch runs again.
    commits = tmp_path / "job" / "checkpoint" / "commits"
    for name in ("1", ".1.crc"):
        (commits / name).unlink(missing_ok=True)
    run_to_end(jobs.dedup_stream(spark.readStream.schema(LOG_SCHEMA).parquet(feed), paths))
    kept = jobs.streamed_first_arrivals(spark, paths).collect()
    assert sorted((r["_id"], r["landed_at"].hour) for r in kept) == [("x", 0), ("y0", 0), ("y1", 1)]


def _staged_by(spark, tables_dir, table, folder, day_col):
    """Writes a table as one Parquet file per landing day, in landing order."""
    rows = spark.read.parquet(os.path.join(tables_dir, f"{table}.parquet"))
    days = sorted(r[0] for r in rows.select(F.to_date(day_col)).distinct().collect())
    paths = []
    for i, day in enumerate(days):
        path = os.path.join(folder, f"part-{i:03d}")
        rows.filter(F.to_date(day_col) == F.lit(day)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize(
    "table,schema,start,read",
    [
        ("landing_lines", LANDING_SCHEMA, jobs.ingest_landed_lines, jobs.ingested_records),
        ("watch_log", LOG_SCHEMA, jobs.landing_hourly_stream, jobs.streamed_landing_hourly),
    ],
)
def test_restart_of_ingest_and_hourly_counts(spark, small, tmp_path, table, schema, start, read):
    staged = _staged_by(spark, small, table, str(tmp_path / "staged"), "landed_at")
    feed = tmp_path / "feed"
    feed.mkdir()
    paths = jobs.StreamPaths(str(tmp_path / "job"))
    third = max(1, len(staged) // 3)
    for batch in (staged[:third], staged[third:]):
        for p in batch:
            os.rename(p, feed / os.path.basename(p))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(str(feed) + "/*")
        run_to_end(start(stream, paths))
    whole = jobs.StreamPaths(str(tmp_path / "whole"))
    run_to_end(start(spark.readStream.schema(schema).parquet(str(feed) + "/*"), whole))
    assert rows_of_spark(read(spark, paths)) == rows_of_spark(read(spark, whole))


def test_shared_log_table_holds_each_good_line_once(spark, small, tmp_path):
    staged = _staged_by(spark, small, "landing_lines", str(tmp_path / "staged"), "landed_at")
    feed, log_path = tmp_path / "feed", str(tmp_path / "log")
    feed.mkdir()
    for p in staged:
        os.rename(p, feed / os.path.basename(p))
    # The log's older records are a part of their own.
    old = spark.read.parquet(os.path.join(small, "watch_log.parquet"))
    replace_parts(old, log_path, "history")
    paths = jobs.StreamPaths(str(tmp_path / "job"))

    def run():
        stream = spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(feed) + "/*")
        run_to_end(jobs.ingest_landed_lines(stream, paths, log_path))

    run()
    # A stop before the last batch was committed: it runs again.
    commits = sorted((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].rename(tmp_path / "lost-commit")
    (commits[-1].parent / f".{commits[-1].name}.crc").rename(tmp_path / "lost-commit.crc")
    run()
    want = landing.landed_log_rows(spark, small).unionByName(old)
    assert rows_of_spark(read_parts(spark, log_path, LOG_SCHEMA)) == rows_of_spark(want.select(*LOG_SCHEMA.names))


def test_current_table_has_one_row_a_key_however_many_batches(spark, tmp_path):
    path = str(tmp_path / "table")
    for k in range(4):
        upsert(spark.range(k, 20 * (k + 1), 3).select("id", F.lit(k).alias("n")), path, ["id"], 4)
    newest = {i: k for k in range(4) for i in range(k, 20 * (k + 1), 3)}
    schema = spark.range(0).select("id", F.lit(0).alias("n")).schema
    assert {tuple(r) for r in read_parts(spark, path, schema).collect()} == set(newest.items())
    assert read_parts(spark, path, schema).count() == len(newest)


def test_landing_hours_are_whole_in_any_time_zone(spark, small):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(streams.stream_landing_hourly(spark, small), small, streams.STREAM_LANDING_HOURLY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_streams_over_empty_tables_give_empty_results(spark, tmp_path):
    folder = tmp_path / "empty"
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.parquet(str(folder / "watch_log.parquet"))
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.parquet(str(folder / "archive_log.parquet"))
    spark.createDataFrame([], LANDING_SCHEMA).coalesce(1).write.parquet(str(folder / "landing_lines.parquet"))
    for name in sorted(CASES):
        df = CASES[name][0](spark, str(folder))
        assert df.count() == 0, name


def _views(spark, folder, batch, views):
    """Adds a file with made-up views of contracts on days of January and February 2026."""
    rows = [
        (f"{batch}-{i}", None, None, ("VOD", contract, None, 5), None, f"{dt.date(2026, 1, 1) + dt.timedelta(day - 1):%Y%m%d}.json", dt.datetime(2026, 3, 1))
        for i, (contract, day) in enumerate(views)
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_silences_are_reported_while_open_and_corrected(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), jobs.StreamPaths(str(tmp_path / "job"))
    told = []
    for batch, views in enumerate([
        [("A", 1), ("B", 1), ("B", 10)],
        [("B", 15)],  # the log reaches day 15: A has been silent for 14 days
        [("B", 20), ("A", 9)],  # a late record withdraws A's silence
        [("B", 23), ("B", 21)],  # day 23: silent again since day 10
        [("A", 30), ("B", 30)],  # A is back
    ]):
        _views(spark, feed, batch, views)
        run_to_end(silences.silence_stream(spark.readStream.schema(LOG_SCHEMA).parquet(feed), paths))
        found = silences.silence_reports(spark, paths).filter(F.col("batch") == batch).collect()
        told.append(sorted((r.Contract, r.silent_from.day, r.silent_to and r.silent_to.day, r.days, r.change) for r in found))
    assert told == [
        [], [("A", 2, None, 14, "opened")], [("A", 2, None, 14, "withdrawn")], [("A", 10, None, 14, "opened")],
        [("A", 10, 29, 20, "changed")],
    ]
    assert [(r.Contract, r.silent_from.day, r.silent_to.day, r.days) for r in silences.current_silences(spark, paths).collect()] == [
        ("A", 10, 29, 20)
    ]


def test_silences_do_not_depend_on_order_or_batches(spark, small, tmp_path):
    log = spark.read.parquet(os.path.join(small, "archive_log.parquet"))
    feed, paths = str(tmp_path / "feed"), jobs.StreamPaths(str(tmp_path / "job"))
    for part in (2, 0, 1):
        log.filter(F.pmod(F.xxhash64("_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(feed)
        run_to_end(silences.silence_stream(spark.readStream.schema(LOG_SCHEMA).parquet(feed), paths))
    assert_same_rows(silences.current_silences(spark, paths), small, streams.STREAM_SILENCE_ALERTS_SQL)
