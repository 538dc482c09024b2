"""Structured Streaming jobs: restarts neither lose nor repeat rows, and
event-time results do not depend on how arrivals are cut into micro-batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clickscope.functions import utc_date
from clickscope.operators.metrics import events_by_type
from clickscope.sources import landing, tables
from clickscope.sparkenv import scratch_path
from clickscope.streaming import eventtime
from clickscope.streaming import jobs as stream_jobs
from tests.oracle import assert_same, duck

UTC = dt.timezone.utc


def _stage_waves(spark, events, source):
    day = utc_date("received_at")
    days = sorted(r[0] for r in events.select(day).distinct().collect())
    mid = days[len(days) // 2]
    for wave in (day < F.lit(mid), day >= F.lit(mid)):
        events.where(wave).write.mode("append").parquet(source)
        yield


def _run_two_waves(spark, events, start):
    source, ckpt = scratch_path(spark, "src"), scratch_path(spark, "ckpt")
    for _ in _stage_waves(spark, events, source):
        start(stream_jobs.read_arrivals(spark, source, tables.SITE_EVENTS_SCHEMA, 4), ckpt).awaitTermination()


def test_event_type_counts_survive_restart(spark, odd_dir):
    events = tables.site_events(spark, odd_dir)
    target = scratch_path(spark, "counts")
    _run_two_waves(spark, events, lambda s, c: stream_jobs.event_type_counts(s, target, c))
    got = spark.read.parquet(target)
    want = events_by_type(events)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_append_is_exactly_once_across_restart(spark, odd_dir):
    events = tables.site_events(spark, odd_dir)
    target = scratch_path(spark, "appended")
    _run_two_waves(spark, events, lambda s, c: stream_jobs.append_events(s, target, c))
    got = spark.read.schema(tables.SITE_EVENTS_SCHEMA).parquet(target)
    assert got.exceptAll(events).count() == 0 and events.exceptAll(got).count() == 0


def _rows(spark, rows):
    return spark.createDataFrame(rows, tables.SITE_EVENTS_SCHEMA)


def _t(day, h, m=0, s=0):
    return dt.datetime(2024, 1, day, h, m, s, tzinfo=UTC)


def test_dedup_stream_drops_copies_and_late_rows(spark):
    # Made-up clickstream rows: an event, its re-sent copy, and a row far behind the watermark.
    a = (1, _t(5, 10), "view", 7, "s1", "mobile", "google")
    rows_wave1 = [a + (_t(5, 10, 0, 1),), (2, _t(6, 12), "view", 8, "s2", "mobile", "email", _t(6, 12, 0, 1))]
    rows_wave2 = [a + (_t(6, 12, 30),), (3, _t(2, 1), "view", 9, "s3", "tablet", "x", _t(6, 13))]
    source, ckpt, target = scratch_path(spark, "src"), scratch_path(spark, "ckpt"), scratch_path(spark, "out")
    for wave in (rows_wave1, rows_wave2):
        _rows(spark, wave).write.mode("append").parquet(source)
        # Each wave is one micro-batch, so the order of its files does not matter.
        eventtime.dedup_events(stream_jobs.read_arrivals(spark, source, tables.SITE_EVENTS_SCHEMA, 100),
                               target, ckpt).awaitTermination()
    got = {(r.user_id, r.received_at) for r in spark.read.parquet(f"{target}/closed").collect()}
    assert got == {(1, dt.datetime(2024, 1, 5, 10, 0, 1)), (2, dt.datetime(2024, 1, 6, 12, 0, 1))}


def _run_hours_in_batches(spark, events, cuts, start):
    """Micro-batches cut inside and between arrival hours, with a restart after each."""
    source, folder, ckpt = scratch_path(spark, "src"), scratch_path(spark, "out"), scratch_path(spark, "ckpt")
    arrived = F.col("received_at")
    for low, high in zip([None, *cuts], [*cuts, None]):
        wave = events if low is None else events.where(arrived >= F.lit(low))
        wave = wave if high is None else wave.where(arrived < F.lit(high))
        wave.write.mode("append").parquet(source)
        start(stream_jobs.read_arrivals(spark, source, tables.SITE_EVENTS_SCHEMA, 1000), folder, ckpt).awaitTermination()
    return folder


EVENT_TIME_JOBS = {
    "daily_active_users": eventtime.STREAM_DAILY_ACTIVE_USERS_SQL,
    "hourly_funnel": eventtime.STREAM_HOURLY_FUNNEL_SQL,
    "session_windows": eventtime.STREAM_SESSION_WINDOWS_SQL,
    "dedup_events": eventtime.STREAM_DEDUP_EVENTS_SQL,
}


@pytest.mark.parametrize("name", sorted(EVENT_TIME_JOBS))
@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_event_time_streams_match_sql_over_all_arrivals(spark, request, name, data):
    path = request.getfixturevalue(data)
    events, products = tables.site_events(spark, path), tables.products(spark, path)
    job = getattr(eventtime, name)

    def start(stream, folder, ckpt):
        return job(stream, products, folder, ckpt) if name == "hourly_funnel" else job(stream, folder, ckpt)

    folder = _run_hours_in_batches(spark, events, [_t(9, 13, 20), _t(20, 7)], start)
    if name == "dedup_events":
        got = eventtime.appended_events(spark, folder, tables.SITE_EVENTS_SCHEMA).drop("batch_id")
    else:
        got = eventtime.results(spark, folder)
        assert spark.read.parquet(f"{folder}/closed").count() > 0
    assert_same(got, duck(path), EVENT_TIME_JOBS[name])


def test_a_session_is_written_once_after_the_watermark_passes_its_end(spark):
    # Made-up clicks of one user: a session over two batches, then a much later event.
    def click(at, arrived):
        return (1, at, "view", 7, "s1", "mobile", "google", arrived)

    waves = [[click(_t(5, 10), _t(5, 10, 0, 1))], [click(_t(5, 10, 20), _t(5, 11))],
             [click(_t(7, 10), _t(7, 10))], [click(_t(7, 10, 1), _t(7, 11, 1))]]
    source, folder, ckpt = scratch_path(spark, "src"), scratch_path(spark, "out"), scratch_path(spark, "ckpt")
    closed = []
    for wave in waves:
        _rows(spark, wave).write.mode("append").parquet(source)
        stream = stream_jobs.read_arrivals(spark, source, tables.SITE_EVENTS_SCHEMA, 1000)
        eventtime.session_windows(stream, folder, ckpt).awaitTermination()
        schema = "user_id BIGINT, events BIGINT"
        closed.append([tuple(r)[:2] for r in spark.read.schema(schema).parquet(f"{folder}/closed").collect()])
    # The later event closes the session only once its own arrival hour is over.
    assert closed == [[], [], [], [(1, 2)]]
    assert sorted(r.events for r in eventtime.results(spark, folder).collect()) == [2, 2]


def test_ingest_counts_match_batch_loaders(spark, small_dir):
    lines = tables.landing_lines(spark, small_dir)
    source, out, ckpt = scratch_path(spark, "drops"), scratch_path(spark, "ingest"), scratch_path(spark, "ckpt")
    by_drop = {}
    for r in lines.collect():
        by_drop.setdefault(r.drop_name, []).append((r.line_number, r.line))
    for name, rows in sorted(by_drop.items()):
        path = os.path.join(source, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for _, line in sorted(rows)))
        stream_jobs.ingest_drops(spark, source, out, ckpt).awaitTermination()
    counts = {r.drop_name: (r.kept_rows, r.quarantined_lines) for r in spark.read.parquet(f"{out}/drop_counts").collect()}
    want = {r.drop_name: (r.kept_rows, r.quarantined_lines) for r in landing.drop_line_counts(lines).collect()}
    assert counts == want
    assert spark.read.parquet(f"{out}/events").count() == landing.load_events_drops(lines).count()
    rejected = ["drop_name", "line_number", "reason"]
    found = spark.read.parquet(f"{out}/quarantine").select(*rejected).collect()
    assert sorted(found) == sorted(landing.quarantine(lines).select(*rejected).collect())


def test_waiting_drops_share_a_micro_batch(spark):
    source, out, ckpt = scratch_path(spark, "drops"), scratch_path(spark, "ingest"), scratch_path(spark, "ckpt")
    for i in range(5):
        os.makedirs(os.path.join(source, str(i)))
        with open(os.path.join(source, str(i), "catalog.csv"), "w", encoding="utf-8") as f:
            f.write(f"product_id\tcategory\tbrand\tprice\n{i}\ttoys\tacme\t1.5\n")
    stream_jobs.ingest_drops(spark, source, out, ckpt).awaitTermination()
    counts = spark.read.parquet(f"{out}/drop_counts").collect()
    assert sorted(r.drop_name for r in counts) == [f"{i}/catalog.csv" for i in range(5)]
    assert {(r.kept_rows, r.quarantined_lines, r.batch_id) for r in counts} == {(1, 0, 0)}
