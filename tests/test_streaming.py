"""Tests for streaming queries, including restarts and late-arriving data."""

import time
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flintmill.plans.invoices.live_spend import watch_mean_spend
from flintmill.plans.topics.trades import watch_trades
from flintmill.plans.topics.web_traffic import watch_web_metrics
from flintmill.session import overridden
from flintmill.sources.files import write_files
from flintmill.sources.literals import from_records
from flintmill.sources.reports import read_report
from flintmill.streaming import sessions
from flintmill.streaming.folds import cut_capped_sessions
from flintmill.streaming.replay import (
    split_points_by_size,
    split_points_by_span,
    replay_in_order,
)
from flintmill.streaming.runs import StreamRun
from flintmill.streaming.sinks import (
    LiveTable,
    as_kafka_records,
    materialize_totals,
    publisher,
    start_complete_mode_query,
)
from flintmill.streaming.sources import Endpoint, sasl_plain_options, stream_files
from tests.support import assert_same_rows, read_parquet_rows, count_scanned_rows


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a file source and returns its stream."""

    def append_rows(rows, schema):
        write_files(
            from_records(spark, rows, schema), str(tmp_path / "inbox"), mode="append"
        )
        return stream_files(spark, str(tmp_path / "inbox"), "parquet", schema)

    return append_rows


def test_late_log_line_republishes_all_metrics_for_its_window(
    spark, tmp_path, run, deliver
):
    def make_log_line(second, url, status):
        return (f"1970-01-01 00:00:0{second}.500 10.0.0.1 s {url} GET {status} 1",)

    for lines in (
        [make_log_line(1, "/ads/2/9/clickfw", 200), make_log_line(2, "/", 200)],
        [make_log_line(1, "/", 500), ("cut",)],
    ):
        metrics_df = watch_web_metrics(
            deliver(lines, "raw_line string"), str(tmp_path), run
        )
    assert read_parquet_rows(tmp_path / "messages" / "batch=1") == [
        ("1000", "1000:(AD#2->1,ERR->1,REQ->2)")
    ]
    reports = read_report(spark, str(tmp_path))["batches"]
    assert [(report["batch"], report["malformed_lines"]) for report in reports] == [
        (0, 0),
        (1, 1),
    ]
    assert sum(row.n for row in metrics_df.collect()) == 5


def test_batch_retry_after_write_is_idempotent(spark, tmp_path, run, deliver):
    counts_df = deliver([("a",), ("a",)], "key string").groupBy("key").count()
    table = LiveTable(spark, str(tmp_path / "counts"), counts_df.schema, ["key"])

    def write_then_fail(batch_df, batch_id):
        table.update(batch_df, batch_id)
        raise OSError("lost")

    with pytest.raises(StreamingQueryException):
        run.each_batch(counts_df, "update", write_then_fail)
    deliver([("a",)], "key string")
    run.each_batch(counts_df, "update", table.update)
    assert run.each_batch(counts_df, "update", table.update) == []
    assert table.current().collect() == [("a", 3)]


def test_live_table_skips_batches_before_latest_snapshot(spark, tmp_path):
    batches = [
        from_records(spark, [(min(n, 2), n)], "key int, n int") for n in range(6)
    ]
    table = LiveTable(
        spark, str(tmp_path), batches[0].schema, ["key"], batches_per_snapshot=2
    )
    assert table.current().collect() == []
    for batch_id, batch_df in enumerate(batches):
        table.update(batch_df, batch_id)
    assert_same_rows(table.current(), [(0, 0), (1, 1), (2, 5)])
    assert_same_rows(table.current(3), [(0, 0), (1, 1), (2, 3)])
    assert len({path.rpartition("/")[0] for path in table.current().inputFiles()}) == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        table.update(batches[0], 0)


@pytest.mark.parametrize(
    "keys", [[5, 700_001], range(999_000, 1_000_000)], ids=["few", "recent"]
)
def test_small_batch_avoids_full_state_scan(spark, tmp_path, keys):
    state_df = spark.range(1_000_000, numPartitions=2).withColumn("n", F.lit(0))
    table = LiveTable(spark, str(tmp_path), state_df.schema, ["id"])
    table.update(state_df.sortWithinPartitions(F.hash("id")), 0)
    table.update(state_df.filter("id = 5").withColumn("n", F.lit(1)), 1)
    with overridden(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = table.touched_by(state_df.filter(f"id IN {tuple(keys)}"), 1)
        assert_same_rows(matched_df, [(key, int(key == 5)) for key in keys])
    assert len(keys) <= count_scanned_rows(matched_df) < 50_000


def test_dashboard_expires_old_windows_and_retains_client_totals(
    spark, tmp_path, run, deliver
):
    def make_trade(trade_time, client, symbol, amount):
        return (f"2024-01-01 {trade_time},1,{client},{symbol},{amount},1,B",)

    for lines in (
        [make_trade("09:00:00", client, "OLD", 10 + client) for client in range(1, 9)],
        [
            make_trade("09:00:01", 8, "EDGE", 1),
            make_trade("10:00:00", 1, "NEW", 4),
            ("cut",),
        ],
        [make_trade("08:00:00", 2, "LATE", 4)],
    ):
        dashboard_df = watch_trades(
            deliver(lines, "raw_line string"), str(tmp_path), run
        )
    top_clients = [("8", 19), ("7", 17), ("2", 16), ("6", 16), ("1", 15)]
    expected = [
        ("BUYS", 1, None, 11),
        ("SELLS", 1, None, 0),
        ("TOP5STOCKS", 1, "NEW", 4),
        ("TOP5STOCKS", 2, "EDGE", 1),
        *(("TOP5CLIENTS", rank, *client) for rank, client in enumerate(top_clients, 1)),
    ]
    assert_same_rows(dashboard_df, expected)
    assert len(read_parquet_rows(tmp_path / "shortlist" / "batch=2")) == 1 + 2 + 5
    reports = read_report(spark, str(tmp_path))["batches"]
    assert [report["malformed_lines"] for report in reports] == [0, 1, 0]


def test_complete_mode_query_overwrites_table_while_running(spark, tmp_path, deliver):
    counts_df = deliver([("idle",), ("busy",)], "dest string").groupBy("dest").count()
    query = start_complete_mode_query(
        counts_df, StreamRun(str(tmp_path / "board"), "100 milliseconds"), "board"
    )
    try:
        query.processAllAvailable()
        assert_same_rows(spark.sql("FROM board"), [("idle", 1), ("busy", 1)])
        deliver([("busy",)], "dest string")
        deadline = time.monotonic() + 60
        while (
            spark.table("board").filter("count = 2").isEmpty()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert_same_rows(spark.sql("FROM board"), [("idle", 1), ("busy", 2)])
    finally:
        query.stop()


def test_late_event_merges_two_sessions(tmp_path, run, deliver):
    def ingest_and_sessionize(*seconds):
        events_df = deliver(
            [("a", f"2024-01-01 00:00:{s}") for s in seconds],
            "ip string, at timestamp_ntz",
        )
        tiles_df = materialize_totals(
            sessions.activity_tiles(events_df, "ip", "at", 10),
            ["ip", "tile"],
            str(tmp_path),
            run,
        )
        return sessions.sessions_from_tiles(tiles_df, "ip", 10).collect()

    assert len(ingest_and_sessionize(15, 35)) == 2
    assert ingest_and_sessionize(25) == [
        ("a", datetime(2024, 1, 1, 0, 0, 15), datetime(2024, 1, 1, 0, 0, 45), 3)
    ]


def test_watermark_bounds_state_size(spark, tmp_path, run, deliver):
    for hours in ([1, 2, 3], [9], [1, 8]):
        rows = [("a", f"2024-01-01 0{hour}:30") for hour in hours]
        events_df = deliver(rows, "ip string, at timestamp_ntz")
        hourly_df = sessions.aggregate_by_tile(
            events_df, "ip", "at", 3600, "2 hours", n=F.count("*")
        )
        table = LiveTable(spark, str(tmp_path), hourly_df.schema, ["ip", "tile"])
        progress = run.each_batch(hourly_df, "update", table.update)
    assert progress[-1]["state_rows"] == 2
    counts_by_hour = {row.tile % 24: row.n for row in table.current().collect()}
    assert counts_by_hour == dict.fromkeys([1, 2, 3, 8, 9], 1)


def test_idle_session_closes_when_another_user_advances_event_time(
    tmp_path, run, deliver
):
    def ingest_event(user, event_time):
        stream_df = deliver(
            [(user, event_time, 1, None)],
            "user string, time long, value double, label string",
        )
        table = cut_capped_sessions(
            stream_df.withColumn("order", F.col("time")),
            run,
            "user",
            5,
            99,
            str(tmp_path),
        )
        return [row.user for row in table.current().filter("is_closed").collect()]

    assert [ingest_event("a", 0), ingest_event("b", 5), ingest_event("b", 6)] == [
        [],
        [],
        ["a"],
    ]


def test_alerts_track_running_mean_per_country(tmp_path, run, deliver):
    schema = "country string, quantity int, unit_price decimal(10,2)"
    for invoice_lines in (
        [("falls", 1, 100), ("idle", 1, 500), ("rises", 1, 1)],
        [("falls", 1, 99), ("rises", 1, 199)],
    ):
        watch_mean_spend(deliver(invoice_lines, schema), 100, str(tmp_path), run)
    alerted_countries = [
        {row[0] for row in read_parquet_rows(tmp_path / "alerts" / f"batch={n}")}
        for n in (0, 1)
    ]
    assert alerted_countries == [{"falls", "idle"}, {"idle", "rises"}]


def test_replay_delivers_each_row_exactly_once_in_ordered_batches(spark, tmp_path):
    batches = []

    def collect_batch(batch_df, batch_id):
        batches.append(sorted(row.clock for row in batch_df.collect()))

    df = spark.range(100, numPartitions=3).select((F.col("id") % 25).alias("clock"))
    splits = split_points_by_size(df, "clock", 5)
    assert split_points_by_span(df.filter("clock < 6 OR clock > 19"), "clock", 5) == [
        4,
        9,
    ]
    replay_in_order(
        df,
        "clock",
        lambda s, run: run.each_batch(s, "append", collect_batch),
        str(tmp_path),
        splits,
    )
    assert len(batches) == 5 and sum(batches, []) == sorted(n % 25 for n in range(100))
    assert all(earlier[-1] < later[0] for earlier, later in pairwise(batches))


def test_extra_columns_become_kafka_headers(spark):
    df = from_records(spark, [("k", "v", 7)], "key string, value string, seen int")
    assert as_kafka_records(df).collect() == [("k", "v", [("seen", b"7")])]
    assert as_kafka_records(df.drop("seen")).collect() == [("k", "v", [])]


def test_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    writer = (
        Endpoint.parse("rate://50")
        .read_lines(spark)
        .writeStream.format("memory")
        .queryName("ticks")
    )
    query = StreamRun(str(tmp_path), interval="200 milliseconds").start(spark, writer)
    try:
        deadline = time.monotonic() + 60
        while spark.table("ticks").isEmpty() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert query.isActive and (None, "0") in spark.table("ticks").collect()
    finally:
        query.stop()


def test_endpoint_parses_address_into_source_options():
    # The broker address and credentials are dummy values.
    sasl_options = sasl_plain_options("reader", 'made"up')
    endpoint = Endpoint.parse(
        "kafka://broker.invalid:9092/a,b?startingOffsets=earliest", **sasl_options
    )
    assert endpoint.options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        **sasl_options,
    }
    assert sasl_options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="made\"up";'
    )
    assert Endpoint.parse("socket://feed.invalid:99").options == {
        "host": "feed.invalid",
        "port": "99",
    }
    with pytest.raises(ValueError, match="one Kafka topic"):
        publisher(endpoint)


@pytest.mark.parametrize(
    "address", ["", "kafka://broker", "kafka:///topic", "socket://host", "rate://x"]
)
def test_endpoint_rejects_invalid_addresses(address):
    with pytest.raises(ValueError):
        Endpoint.parse(address)
