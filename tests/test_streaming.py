"""Tests that streaming jobs produce the same tables despite out-of-order data, redelivery and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import awkward_tables as made_up
from tests.brute_force import GovernanceOracle
from tests.support import assert_same_rows, write_tables
from tillhouse.jobs import streams, streams_sql
from tillhouse.model import FACT_SALES
from tillhouse.sources.folders import Journal
from tillhouse.sources.inputs import read_input, stored_bytes
from tillhouse.streaming import sales
from tillhouse.streaming.replay import BATCH_BYTES_KEY, Feed, HistoryChangedError

DEDUPLICATION_KEYS = {"request_id", "grant_request_id", "change_id"}
STREAMING_JOBS = [name for name in vars(streams) if name.startswith("stream_")]


class ShuffledFeed(Feed):
    """Feed that delivers the newest rows first, then redelivers every row if the table has a deduplication key."""

    def __init__(self, df, arrival_col, location, **kwargs):
        super().__init__(df, arrival_col, location, slices=2, **kwargs)
        self._again = df if arrival_col in DEDUPLICATION_KEYS else df.limit(0)

    def land(self, slice_index):
        super().land(1 - slice_index)
        if slice_index == 1:
            self._again.write.parquet((self.inbox / "again").path)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("streamed"), made_up.TABLES)


@pytest.fixture
def rough_delivery(monkeypatch):
    """Deliver feeds out of order and inject a crash right after each table's commit in a job's last batch."""
    original_publish = Journal.publish
    crashed_paths = set()

    def publish_then_crash(journal, version, record):
        original_publish(journal, version, record)
        if journal._folder.path not in crashed_paths:
            crashed_paths.add(journal._folder.path)
            raise OSError("the power went out")

    def replay_with_retries(start_job, *feeds):
        for slice_index in range(2):
            for feed in feeds:
                feed.land(slice_index)
            while True:
                try:
                    start_job(*[feed.stream() for feed in feeds]).awaitTermination()
                    break
                except StreamingQueryException as exc:
                    assert "the power went out" in str(exc)
            monkeypatch.setattr(Journal, "publish", publish_then_crash)
        assert crashed_paths

    monkeypatch.setattr(streams, "Feed", ShuffledFeed)
    monkeypatch.setattr(streams, "replay", replay_with_retries)


def expected_rows(inputs, job_name):
    if job_name == "stream_policy_upsert":
        return [
            (*key, *versions[-1][:2], versions[-1][3])
            for key, versions in GovernanceOracle(inputs).versions().items()
        ]
    if job_name == "stream_governed_daily_totals":
        oracle = GovernanceOracle(inputs)
        return oracle.totals(oracle.visible("dashboard"), "sale_date", "region")
    return inputs.sql(getattr(streams_sql, job_name.upper()))


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_unaffected_by_reordering_redelivery_and_crashes(
    spark, inputs, rough_delivery, name
):
    assert_same_rows(
        getattr(streams, name)(spark, inputs.dir), expected_rows(inputs, name)
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_interrupted_job_resumes_and_reruns_idempotently(
    spark, inputs, location, monkeypatch, name
):
    def stop_after_one_batch(start_job, *feeds):
        for feed in feeds:
            feed.land(0)
        start_job(*[feed.stream() for feed in feeds]).awaitTermination()
        raise InterruptedError

    job = partial(getattr(streams, name), spark, inputs.dir, location)
    monkeypatch.setattr(streams, "Feed", partial(Feed, slices=2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(streams, "replay", stop_after_one_batch)
        job()
    for _ in range(2):
        assert_same_rows(job(), expected_rows(inputs, name))


def test_rerun_ingests_new_rows_and_rejects_changed_history(spark, location, tmp_path):
    for staged_rows in (made_up.SALES[:5], made_up.SALES * 2):
        inputs = write_tables(tmp_path, {"staged_sales": staged_rows})
        summary_df = streams.stream_sales_summary(spark, inputs.dir, location)
        assert_same_rows(summary_df, inputs.sql(streams_sql.STREAM_SALES_SUMMARY))
    with pytest.raises(HistoryChangedError, match="gone"):
        streams.stream_sales_summary(
            spark, write_tables(tmp_path, {"staged_sales": made_up.SALES}).dir, location
        )


def test_feed_rejects_lines_appended_to_existing_file(spark, location, tmp_path):
    def make_feed(lines):
        lines_df = read_input(
            spark, write_tables(tmp_path, {"csv_lines": lines}).dir, "csv_lines"
        )
        return Feed(lines_df, "file_id", location, whole_groups=True)

    make_feed(made_up.LINES[:3])
    with pytest.raises(HistoryChangedError, match="file_id"):
        make_feed(made_up.LINES)


def test_large_history_is_split_into_more_batches(
    spark, sample_tables, location, configure
):
    requests_df = read_input(spark, sample_tables.dir, "read_requests")
    configure(BATCH_BYTES_KEY, stored_bytes(requests_df) // 5 + 1)
    feed = Feed(requests_df, "request_id", location)
    feed.land(4)
    assert feed.slices == 5
    assert spark.read.parquet(f"{feed.inbox.path}/slice-4").count() == pytest.approx(
        requests_df.count() / 5, rel=0.1
    )


def test_history_is_split_with_one_concurrent_writer_per_slice(
    spark, inputs, location, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def record_writer_limit(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_writer_limit)
    feed = Feed(read_input(spark, inputs.dir, "staged_sales"), "sale_id", location)
    # Spark falls back to sorting a task's remaining rows as soon as it reaches the concurrent writer limit.
    assert writer_limits[0] > feed.slices == 3 and spark.conf.get(conf_key) == "0"
    assert_same_rows(
        spark.read.option("recursiveFileLookup", True).parquet(location), made_up.SALES
    )


def test_csv_files_are_ingested_exactly_once_on_arrival(warehouse, tmp_path):
    for new_file_ids in ([1, 4], [2, 5], []):
        for file_id in new_file_ids:
            (tmp_path / f"{file_id}.csv").write_text(
                "\n".join(made_up.FILES[file_id]), encoding="utf-8"
            )
        sales.ingest_files(warehouse, str(tmp_path)).awaitTermination()
    assert warehouse.table(FACT_SALES).count() == 5 + 2 + 2
    quarantined_by_file = (
        warehouse.report("quarantine")
        .read()
        .groupBy(F.substring_index("file_id", "/", -1))
    )
    assert_same_rows(
        quarantined_by_file.agg(F.count("*"), F.max("line_no")),
        [("4.csv", 1, 2), ("5.csv", 16, 19)],
    )
