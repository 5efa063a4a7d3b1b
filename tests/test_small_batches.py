"""Tests that the cost of an incremental update scales with batch size rather than table size."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests import awkward_tables as made_up
from tests.support import (
    as_tuples,
    assert_same_rows,
    at,
    make_df,
    get_physical_plan,
    write_tables,
)
from tillhouse import model
from tillhouse.jobs import streams, streams_sql
from tillhouse.operators import corrections, reports, sessions
from tillhouse.operators.fact import price_sales
from tillhouse.plans.joins import BROADCAST_BYTES_KEY, Lookup
from tillhouse.sources.stored_table import Layout, StoredTable
from tillhouse.streaming import access
from tillhouse.streaming.batches import Batch
from tillhouse.warehouse import build, summaries, upkeep
from tillhouse.warehouse.access import grant


@pytest.fixture
def spy(monkeypatch):
    """Provide a helper that patches a function to record one positional argument from each call."""

    def install_spy(target, name, arg_index=0):
        original = getattr(target, name)
        captured_args = []

        def record_call(*args, **kwargs):
            captured_args.append(args[arg_index])
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, record_call)
        return captured_args

    return install_spy


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_single_sale_aggregates_one_group_and_rewrites_one_bucket(
    spark, warehouse, configure, spy, broadcast_bytes
):
    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    fact_df = price_sales(make_df(spark, made_up.SALES, model.SALE_SCHEMA))
    summary = summaries.MaterializedSummary(warehouse, "s")
    summary.replace(reports.build_summary_state(fact_df))
    folders_before = set(summary.table.published().folders)
    aggregated_dfs = spy(summaries, "apply_deltas")

    changed_df = summary.refresh(
        corrections.compute_summary_deltas(fact_df.filter("sale_id = 19"))
    )
    assert as_tuples(changed_df) == [
        ("Even", "Tools", "Omar", 2, Decimal(200), 2, "updated")
    ]
    assert aggregated_dfs[0].count() == 1
    assert (
        len(folders_before) > 5
        and len(folders_before - set(summary.table.published().folders)) == 1
    )
    assert_same_rows(
        summary.read(),
        reports.build_summary_state(fact_df.union(fact_df.filter("sale_id = 19"))),
    )


def test_large_batch_spanning_all_buckets_is_aggregated_without_joins(
    spark, warehouse, configure, spy
):
    configure(BROADCAST_BYTES_KEY, -1)
    fact_df = price_sales(make_df(spark, made_up.SALES, model.SALE_SCHEMA))
    summary = summaries.MaterializedSummary(warehouse, "s")
    summary.replace(reports.build_summary_state(fact_df))
    joined_dfs = spy(Lookup, "join", 1)

    changed_df = summary.refresh(
        corrections.compute_summary_deltas(fact_df), {"batch": 7}
    )
    assert not joined_dfs and summary.table.notes() == {"buckets": 16, "batch": 7}
    assert_same_rows(
        summary.read(), reports.build_summary_state(fact_df.union(fact_df))
    )
    assert_same_rows(
        changed_df.filter("status = 'updated'").drop("status"), summary.read()
    )


def test_single_correction_ranks_only_its_key_and_does_not_shuffle_unchanged_rows(
    spark, warehouse, spy
):
    build.write_fact(warehouse, make_df(spark, made_up.SALES, model.SALE_SCHEMA))
    upkeep.merge_corrections(
        warehouse, make_df(spark, made_up.CORRECTIONS, model.CORRECTION_SCHEMA)
    )
    ranked_dfs = spy(corrections, "first_rows")
    written_dfs = spy(StoredTable, "replace_partitions", 1)
    scanned_dfs = spy(corrections.LatestCorrections, "removed", 1)

    deletion = (99, at("07-10 00:00"), "delete", 18, *[None] * 8)
    assert upkeep.merge_corrections(
        warehouse, make_df(spark, [deletion], model.CORRECTION_SCHEMA)
    ) == {"2024-01-31"}
    assert_same_rows(ranked_dfs[0].select("change_id"), [(9,), (99,)])
    assert "GreaterThanOrEqual(sale_id,18)" in get_physical_plan(scanned_dfs[0])
    plan = get_physical_plan(written_dfs[0])
    assert " Exchange" not in plan[: plan.index("Scan parquet")]


def sales_with_corrections(spark):
    """Return 20,000 sales over four days and a correction for every 20th sale, alternating upserts and deletes."""
    sale = made_up.SALES[0]
    sales = [
        (sale_id, date(2024, 1, 1 + sale_id % 7 % 4), *sale[2:])
        for sale_id in range(20_000)
    ]
    change_types = {0: "upsert", 20: "delete"}
    changes = [
        (sale_id, at("07-10 00:00"), change_types[sale_id % 40], sale_id, *sale[1:])
        for sale_id in range(0, 20_000, 20)
    ]
    return make_df(spark, sales, model.SALE_SCHEMA), make_df(
        spark, changes, model.CORRECTION_SCHEMA
    )


def test_corrections_above_broadcast_threshold_shuffle_few_unchanged_rows(
    spark, warehouse, configure, spy
):
    configure(BROADCAST_BYTES_KEY, 10_000)
    sales_df, changes_df = sales_with_corrections(spark)
    build.write_fact(warehouse, sales_df)
    joined_dfs = spy(Lookup, "join", 1)
    written_dfs = spy(StoredTable, "replace_partitions", 1)

    upkeep.merge_corrections(warehouse, changes_df)
    assert 1000 < max(df.count() for df in joined_dfs) < 1300
    plan = get_physical_plan(written_dfs[0])
    assert " Exchange" not in plan[: plan.index("Scan parquet")]
    expected_df = sales_df.filter("sale_id % 20 > 0").union(
        changes_df.filter("sale_id % 40 = 0").select(*model.SALE_COLUMNS)
    )
    assert_same_rows(
        warehouse.table(model.FACT_SALES).select(*model.FACT_COLUMNS),
        price_sales(expected_df),
    )


def test_change_id_join_shuffles_only_corrected_sales(spark, tmp_path, configure, spy):
    configure(BROADCAST_BYTES_KEY, 50_000)
    sales, changes = map(as_tuples, sales_with_corrections(spark))
    inputs = write_tables(
        tmp_path, {"staged_sales": sales, "sale_corrections": changes}
    )
    joined_dfs = spy(Lookup, "join", 1)

    fact_df = streams.stream_corrections_merge(spark, inputs.dir)
    assert 500 <= joined_dfs[-1].count() < 800
    assert_same_rows(fact_df, inputs.sql(streams_sql.STREAM_CORRECTIONS_MERGE))


def test_late_event_reopens_only_affected_sessions(spark, warehouse, tmp_path, spy):
    def ingest_requests(*requests):
        rows = [
            (request_id, at(time), principal, "core.a", None)
            for request_id, time, principal in requests
        ]
        make_df(spark, rows, model.READ_SCHEMA).write.parquet(
            str(tmp_path), mode="append"
        )
        stream_df = spark.readStream.schema(model.READ_SCHEMA).parquet(str(tmp_path))
        access.track_sessions(warehouse, stream_df).awaitTermination()
        return set(access.session_visits(warehouse).published().folders)

    kim_requests = [
        (1, "03-01 10:00", "kim"),
        (2, "03-01 11:00", "kim"),
        (3, "03-01 11:31", "kim"),
        (4, "03-05 10:00", "kim"),
    ]
    folders_before = ingest_requests(*kim_requests, (5, "03-01 10:30", "lee"))
    merged_dfs = spy(sessions, "merge_visits")
    folders_after = ingest_requests((6, "03-01 10:30", "kim"))

    reopened = [("kim", at(f"03-01 {time}")) for time in ("10:00", "10:30", "11:00")]
    assert_same_rows(merged_dfs[0].select("principal", "started_at"), reopened)
    assert [folder[-10:] for folder in folders_before & folders_after] == ["2024-03-05"]
    sessions_df = sessions.sessions(access.session_visits(warehouse).read())
    assert_same_rows(
        sessions_df.select("principal", "num_requests"),
        [("kim", 3), ("kim", 1), ("kim", 1), ("lee", 1)],
    )


@pytest.mark.parametrize(
    "layout, file_bytes, folders",
    [(Layout(), 2**28, 2), (Layout("day"), 2**28, 2), (Layout(), 1, 4)],
)
def test_appended_batches_are_compacted_unless_table_is_large(
    spark, tmp_path, monkeypatch, layout, file_bytes, folders
):
    monkeypatch.setattr(upkeep, "FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(upkeep, "FILE_BYTES", file_bytes)
    table = StoredTable(spark, str(tmp_path), layout)
    for batch_id in (0, 1, 2, 2, 3):
        batch_df = make_df(spark, [(batch_id, "monday")], "number long, day string")
        Batch(batch_df, "stream", batch_id).append_to(table, batch_df)
    assert len(table.published().folders) == folders
    assert_same_rows(table.read(), [(batch_id, "monday") for batch_id in range(4)])


def test_correction_merge_compacts_tables_and_preserves_change_versions(
    spark, warehouse, monkeypatch
):
    def merge(change_id, time, sale_id):
        upsert = (change_id, at(time), "upsert", sale_id, *sale[1:])
        return upkeep.merge_corrections(
            warehouse, make_df(spark, [upsert], model.CORRECTION_SCHEMA)
        )

    monkeypatch.setattr(upkeep, "FOLDERS_PER_PARTITION", 1)
    sale = made_up.SALES[0]
    build.write_fact(warehouse, make_df(spark, [sale], model.SALE_SCHEMA))
    assert (
        merge(1, "07-10 00:00", 101)
        and merge(2, "07-10 00:00", 102)
        and not merge(3, "07-09 00:00", 101)
    )
    fact_table = warehouse.stored(model.FACT_SALES)
    corrections_table = upkeep.get_applied_corrections_table(warehouse)
    assert (
        len(fact_table.published().folders)
        == len(corrections_table.published().folders)
        == 1
    )
    assert_same_rows(fact_table.read().select("sale_id"), [(sale[0],), (101,), (102,)])


def run_streaming_job(spark, source_dir, job, schema, *rows):
    make_df(spark, list(rows), schema).write.parquet(str(source_dir), mode="append")
    job(spark.readStream.schema(schema).parquet(str(source_dir))).awaitTermination()


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_single_grant_request_rewrites_one_bucket(
    spark, warehouse, tmp_path, configure, broadcast_bytes
):
    def request_grant(request_id, time, principal):
        request = (request_id, at(time), principal, "core", "READER")
        run_streaming_job(
            spark,
            tmp_path,
            partial(access.merge_grant_requests, warehouse),
            model.GRANT_REQUEST_SCHEMA,
            request,
        )
        return set(warehouse.stored_grants.published().folders)

    configure(BROADCAST_BYTES_KEY, broadcast_bytes)
    existing_grants = [(f"user{i}", "core", "READER") for i in range(200)]
    warehouse.stored_grants.replace(make_df(spark, existing_grants, model.GRANT_SCHEMA))
    folders_before = request_grant(1, "03-02 10:00", "kim")
    assert (
        len(folders_before) > 5
        and len(folders_before - request_grant(2, "03-01 10:00", "kim")) == 1
    )

    grant(warehouse, "lee", "core", "READER")
    request_grant(3, "03-03 10:00", "lee")
    new_grants = [
        ("kim", "core", "READER", at("03-01 10:00")),
        ("lee", "core", "READER", None),
    ]
    assert_same_rows(
        warehouse.grants(), [(*row, None) for row in existing_grants] + new_grants
    )


def test_single_policy_change_rewrites_one_bucket(spark, warehouse, tmp_path):
    def submit_change(change_id, predicate):
        row = (change_id, at("03-01 10:00"), model.FACT_SALES, "p0", ["kim"], predicate)
        run_streaming_job(spark, tmp_path, job, model.POLICY_CHANGE_SCHEMA, row)
        return set(warehouse.stored_policies.published().folders)

    catalog_df = make_df(
        spark, [(model.FACT_SALES, "core", "table", [])], model.OBJECT_SCHEMA
    )
    job = partial(access.apply_policy_changes, warehouse, catalog_df)
    existing_policies = [
        (model.FACT_SALES, f"p{i}", ["kim"], "TRUE") for i in range(200)
    ]
    warehouse.stored_policies.replace(
        make_df(spark, existing_policies, model.POLICY_SCHEMA)
    )
    folders_before = submit_change(1, "quantity > 1")
    folders_after = submit_change(2, "quantity > 2")
    assert (
        len(folders_before) > 5
        and len(folders_before - folders_after) == 1
        and submit_change(3, "no such thing") == folders_after
    )
    expected = [(*existing_policies[0][:3], "quantity > 2"), *existing_policies[1:]]
    assert_same_rows(
        warehouse.policies().select(*model.POLICY_COLUMNS),
        make_df(spark, expected, model.POLICY_SCHEMA),
    )
