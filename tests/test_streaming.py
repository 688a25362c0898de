"""Streaming results are independent of arrival order, batch boundaries, duplicates and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from quartermark.sources.schemas import PERIOD_INCOME
from quartermark.sources.tables import StoredTable
from quartermark.streaming.dealings import WEEKLY_DEALINGS, stream_weekly_dealings
from quartermark.streaming.earnings import (
    FILING_LOG,
    GUIDANCE_AND_FLASHES,
    GUIDANCE_BREACHES,
    SHARE_CHANGES,
    stream_guidance_breaches,
    stream_period_income,
)
from quartermark.streaming.intake import Intake
from quartermark.streaming.quotes import (
    DAILY_VALUATIONS,
    LATEST_QUOTES,
    VALUATION_INPUTS,
    stream_latest_quotes,
    stream_valuations,
)
from tests.compare import assert_same_rows, run_reference_query, collect_sorted_rows
from tests.markets import generate_adversarial_feeds, write_feeds

STREAMED_FEEDS = {
    stream_period_income: ("forecast", "express", "income"),
    stream_valuations: ("daily",),
    stream_latest_quotes: ("daily", "dailybasic"),
    stream_weekly_dealings: ("stk_holdertrade",),
    stream_guidance_breaches: ("forecast", "express"),
}


def make_out_of_order_deliveries(stream):
    """Return the static feeds and the streamed feeds split into three out-of-order deliveries."""
    feeds = generate_adversarial_feeds(seed=2)
    streamed = {name: feeds.pop(name) for name in STREAMED_FEEDS[stream]}
    return feeds, [
        {name: rows[i::3] for name, rows in streamed.items()} for i in range(3)
    ]


@pytest.mark.parametrize("stream", STREAMED_FEEDS)
def test_restart_handles_late_and_duplicate_rows_in_old_files(
    spark, warehouse, tmp_path, stream
):
    static_feeds, deliveries = make_out_of_order_deliveries(stream)
    feed_dir = write_feeds(tmp_path / "feeds", static_feeds | deliveries[0])
    assert_same_rows(
        stream(spark, feed_dir, warehouse), run_reference_query(stream, feed_dir)
    )

    duplicates = {name: rows[:50] for name, rows in deliveries[0].items()}
    for index, delivery in enumerate([*deliveries[1:], duplicates], start=1):
        write_feeds(feed_dir, delivery, str(index))
        backdated_time = time.time() - index * 31 * 86_400
        for file in feed_dir.glob(f"*/{index}.parquet"):
            os.utime(file, (backdated_time, backdated_time))
    result_df = stream(spark, feed_dir, warehouse, intake=Intake(max_files=2))
    assert_same_rows(result_df, run_reference_query(stream, feed_dir))


@pytest.mark.parametrize(
    "stream, last_written",
    [
        (stream_period_income, FILING_LOG),
        (stream_period_income, PERIOD_INCOME),
        (stream_valuations, DAILY_VALUATIONS),
        (stream_latest_quotes, LATEST_QUOTES),
        (stream_weekly_dealings, WEEKLY_DEALINGS),
        (stream_guidance_breaches, GUIDANCE_AND_FLASHES),
        (stream_guidance_breaches, GUIDANCE_BREACHES),
    ],
)
def test_batch_replay_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch, stream, last_written
):
    static_feeds, deliveries = make_out_of_order_deliveries(stream)
    feed_dir = write_feeds(tmp_path / "feeds", static_feeds | deliveries[0])
    original_publish = StoredTable._publish

    def publish_then_fail(table, *args):
        original_publish(table, *args)
        if table.layout is last_written:
            raise RuntimeError("stopped before the progress was recorded")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_publish", publish_then_fail)
        stream(spark, feed_dir, warehouse)
    assert_same_rows(
        stream(spark, feed_dir, warehouse), run_reference_query(stream, feed_dir)
    )


@pytest.mark.parametrize(
    "stream, feed, row, rewritten",
    [
        (
            stream_period_income,
            "express",
            ("0000001.XA", "20210801", "20210630", 1e6),
            [(SHARE_CHANGES, 0), (FILING_LOG, 1), (PERIOD_INCOME, 1)],
        ),
        (
            stream_valuations,
            "daily",
            ("0000001.XA", "20200828", 99.0),
            [(PERIOD_INCOME, 0), (VALUATION_INPUTS, 0), (DAILY_VALUATIONS, 1)],
        ),
        (
            stream_guidance_breaches,
            "express",
            ("0000001.XA", "20200828", "20200630", 9e9),
            [(GUIDANCE_AND_FLASHES, 1), (GUIDANCE_BREACHES, 1)],
        ),
    ],
)
def test_single_row_batch_skips_share_count_scan_and_rewrites_one_partition(
    spark, warehouse, tmp_path, stream, feed, row, rewritten
):
    feed_dir = write_feeds(tmp_path / "feeds", generate_adversarial_feeds(seed=2))
    stream(spark, feed_dir, warehouse)
    folders_before = [warehouse.table(spec).folders for spec, _ in rewritten]
    expected = run_reference_query(stream, write_feeds(feed_dir, {feed: [row]}, "1"))

    # Corrupt the file, preserving its size and timestamps, so that any scan of it fails.
    share_counts_file = feed_dir / "dailybasic.parquet" / "0.parquet"
    file_stat = share_counts_file.stat()
    share_counts_file.write_bytes(bytes(file_stat.st_size))
    os.utime(share_counts_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    assert_same_rows(stream(spark, feed_dir, warehouse), expected)
    for folders, (spec, expected_rewrites) in zip(
        folders_before, rewritten, strict=True
    ):
        assert len(folders) > 1
        assert (
            len(warehouse.table(spec).folders.items() - folders.items())
            == expected_rewrites
        )


def test_late_trade_rewrites_only_its_quarter_partition(spark, warehouse, tmp_path):
    trades = [("A", "20190106", "IN", 5.0), ("A", "20200828", "DE", 2.0)]
    feed_dir = write_feeds(tmp_path / "feeds", {"stk_holdertrade": trades})
    stream_weekly_dealings(spark, feed_dir, warehouse)
    latest_partition_dir = warehouse.table(WEEKLY_DEALINGS).folders["2020-07-01"]

    write_feeds(feed_dir, {"stk_holdertrade": trades[:1]}, "late")
    totals_df = stream_weekly_dealings(spark, feed_dir, warehouse)
    assert collect_sorted_rows(totals_df, "week_start", "dealings", "net_volume") == [
        (date(2018, 12, 31), 2, 10.0),
        (date(2020, 8, 24), 1, -2.0),
    ]
    assert (
        warehouse.table(WEEKLY_DEALINGS).folders["2020-07-01"] == latest_partition_dir
    )


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    feeds = {"stk_holdertrade": [("A", "20200828", "IN", 5.0)]}
    feed_dir = write_feeds(tmp_path / "feeds", feeds)
    staged_file = (
        write_feeds(tmp_path / "later", feeds) / "stk_holdertrade.parquet" / "0.parquet"
    )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while warehouse.table(WEEKLY_DEALINGS).properties.get("batch_id") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        options = Intake(every="100 milliseconds")
        future = pool.submit(
            stream_weekly_dealings, spark, feed_dir, warehouse, intake=options
        )
        try:
            wait_for_batch(0)
            staged_file.rename(feed_dir / "stk_holdertrade.parquet" / "1.parquet")
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "dealings", "bought") == [(2, 10.0)]
