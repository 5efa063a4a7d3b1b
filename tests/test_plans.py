"""Joins and windows stay correct and balanced under data skew, with a third of the rows on one hot key."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan
from tillhouse.jobs import reports
from tillhouse.plans import joins
from tillhouse.plans.groups import scan_groups
from tillhouse.plans.scratch import create_scratch_folder, get_checkpoint_folder


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(0, 6000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr("nullif(id % 400, 7) AS key", "id AS value")


@pytest.fixture
def too_large_to_broadcast(configure):
    configure(joins.BROADCAST_BYTES_KEY, 1000)
    configure(joins.ROWS_PER_TASK_KEY, 100)
    configure("spark.sql.shuffle.partitions", 8)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(
    skewed, table, too_large_to_broadcast, how, null_safe
):
    join_condition = (
        skewed.key.eqNullSafe(table.key) if null_safe else skewed.key == table.key
    )
    expected_df = skewed.join(table, join_condition, how).drop(table.key)
    assert_same_rows(
        joins.lookup_join(skewed, table, ["key"], how, null_safe=null_safe), expected_df
    )


@pytest.mark.parametrize(
    "how, room",
    [("inner", 4000), ("left", 4000), ("left_semi", 200), ("left_anti", 200)],
)
def test_bloom_filter_join_matches_plain_join(skewed, table, configure, how, room):
    configure(joins.BROADCAST_BYTES_KEY, room)
    assert_same_rows(
        joins.SparseLookup(table, ["key"]).join(skewed, how),
        skewed.join(table, "key", how),
    )


def test_bloom_filter_join_handles_mismatched_key_types(skewed, table, configure):
    configure(joins.BROADCAST_BYTES_KEY, 4000)
    int_key_df = skewed.withColumn("key", F.col("key").cast("int"))
    assert_same_rows(
        joins.SparseLookup(table, ["key"]).join(int_key_df, "inner"),
        int_key_df.join(table, "key"),
    )


def test_lookup_table_is_broadcast_only_within_size_threshold(skewed, table, configure):
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(skewed, table, ["key"])
    )
    configure(joins.BROADCAST_BYTES_KEY, 1000)
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(skewed, table, ["key"])
    )


def test_salting_spreads_duplicate_hot_key_rows_across_tasks(
    skewed, table, too_large_to_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = joins.lookup_join(skewed.select("key"), table, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.filter("key = 0").select("task").distinct().count() >= 4


def test_salting_spreads_single_partition_hot_key_across_tasks(
    spark, table, too_large_to_broadcast, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    hot_key_df = spark.range(0, 2000, numPartitions=1).withColumn(
        "key", F.col("id") % 1
    )
    assert (
        joins.lookup_join(hot_key_df, table, ["key"])
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 4
    )


def test_full_rows_are_compared_only_for_duplicate_sale_ids(spark, sample_tables):
    plan = get_physical_plan(reports.repeated_sale_ids(spark, sample_tables.dir))
    assert (
        plan.index("Exchange")
        < plan.index("BroadcastHashJoin LeftSemi")
        < plan.index("Scan parquet")
    )


def test_summary_registers_global_temp_view_without_leaking_views(spark, sample_tables):
    num_views_before = spark.sql("SHOW VIEWS").count()
    summary_df = reports.sales_summary(spark, sample_tables.dir)
    assert spark.table("global_temp.sales_summary").count() == summary_df.count()
    assert spark.sql("SHOW VIEWS").count() == num_views_before


def test_range_partitioned_group_scan_matches_window_functions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    weight = F.col("id") % 4
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("id")
    expected_df = skewed.select(
        "*",
        F.sum(weight).over(ordered_window),
        F.sum(weight).over(group_window),
        F.lead("id").over(ordered_window),
    )
    assert_same_rows(scan_groups(skewed, ["key"], ["id"], weight), expected_df)


def test_reports_prune_columns_and_limit_before_shuffle(spark, sample_tables):
    region_plan = get_physical_plan(reports.sales_by_region(spark, sample_tables.dir))
    assert (
        "struct<region:string,quantity:bigint,unit_price:double,discount_pct:bigint>"
        in region_plan
    )
    assert "partial_sum" in region_plan and "Python" not in region_plan
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.top_sales_groups(spark, sample_tables.dir)
    )
    sellers_plan = get_physical_plan(
        reports.top_sellers_per_region(spark, sample_tables.dir)
    )
    assert (
        sellers_plan.count("ReadSchema") == 1
        and "row_number(), 6, Partial" in sellers_plan
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").startswith(get_checkpoint_folder(spark))


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
