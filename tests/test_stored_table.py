"""Tests that writes to stored tables are atomic and preserve the table layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import JAN, MAR, SALES
from tests.support import assert_same_rows, make_df
from tillhouse.model import SALE_SCHEMA
from tillhouse.plans.joins import ROWS_PER_TASK_KEY
from tillhouse.sources.folders import ConcurrentWriteError, Folder, Journal
from tillhouse.sources.stored_table import BY_DAY_AND_REGION, StoredTable
from tillhouse.warehouse.upkeep import compact


@pytest.fixture
def sales(spark):
    return make_df(spark, SALES, SALE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, sales):
    stored_table = StoredTable(spark, str(tmp_path / "odd name"), BY_DAY_AND_REGION)
    stored_table.replace(sales)
    return stored_table


def skewed_sales(spark):
    """Generate ten days of sales, with a third of the rows on the first day."""
    return spark.range(0, 300_000, numPartitions=8).select(
        F.expr(
            "DATE '2024-01-01' + CAST(IF(id % 3 = 0, 0, 1 + id DIV 3 % 9) AS INT)"
        ).alias("sale_date"),
        (F.col("id") % 5).cast("string").alias("region"),
        F.xxhash64("id").alias("sale_id"),
    )


def test_round_trip_preserves_rows_and_schema(spark, table, sales):
    reopened = StoredTable(spark, table.location)
    assert reopened.read().dtypes == sales.dtypes
    assert_same_rows(reopened.read(), SALES)
    assert reopened.published().layout == BY_DAY_AND_REGION
    assert reopened.partitions() == {sale[1] and str(sale[1]) for sale in SALES}


def test_each_file_is_sorted_by_region(table):
    files = list(Path(table.location).rglob("*.parquet"))
    assert len(files) == len(table.partitions())
    for file in files:
        regions = pq.ParquetFile(file).read()["region"].to_pylist()
        assert regions == sorted(
            regions, key=lambda region: (region is not None, region)
        )


def test_replace_overwrites_all_rows_and_preserves_earlier_snapshots(table, sales):
    snapshot_df = table.read()
    table.replace(table.read().filter(F.col("sale_date") == JAN))
    assert_same_rows(table.read(), [sale for sale in SALES if sale[1] == JAN])
    table.replace(sales.limit(0))
    assert table.read().dtypes == sales.dtypes and table.read().isEmpty()
    assert_same_rows(snapshot_df, SALES)


@pytest.mark.parametrize("write", [StoredTable.replace, StoredTable.append])
def test_failed_write_leaves_table_unchanged(table, write):
    failing_col = F.when(F.col("sale_id") == 12, F.raise_error("disk full")).otherwise(
        F.col("seller")
    )
    failing_df = table.read().withColumn("seller", failing_col)
    with pytest.raises(Exception, match="disk full"):
        write(table, failing_df, shuffle=False)
    assert table.published().number == 1
    assert_same_rows(table.read(), SALES)


def test_partition_overwrite_preserves_files_in_other_partitions(table, sales):
    folders_before = set(table.published().folders)
    table.replace_partitions(sales.filter("sale_id = 2"), [str(MAR), None])
    assert_same_rows(
        table.read(),
        [sale for sale in SALES if sale[1] not in (MAR, None) or sale[0] == 2],
    )
    replaced_folders = folders_before - set(table.published().folders)
    assert len(replaced_folders) == 2
    assert set(table.retired_folders()) == {
        f"{table.data_path}/{folder}" for folder in replaced_folders
    }


def test_append_rejects_schema_mismatch(table, sales):
    with pytest.raises(ValueError, match="holds struct"):
        table.append(sales.withColumn("quantity", F.lit("many")))


def test_publishing_duplicate_version_raises(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path)))
    journal.publish(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        journal.publish(1, {"writer": "second"})
    assert journal.latest() == (1, {"writer": "first"})


def test_latest_returns_highest_version(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path / "[odd] {name}")))
    assert journal.latest() == (0, None)
    for version in (3, 12, 1, 100, 9, 27):
        journal.publish(version, {"number": version})
    assert journal.latest() == (100, {"number": 100})


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    stored_table = StoredTable(spark, str(tmp_path), BY_DAY_AND_REGION)
    stored_table.replace(skewed_sales(spark))
    assert stored_table.files().filter("partition = '2024-01-01'").first().num_files > 1


def test_compaction_scales_file_count_to_partition_size(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), BY_DAY_AND_REGION)
    sales_df = skewed_sales(spark)
    stored_table.append(sales_df, shuffle=False)
    assert len(compact(stored_table, file_bytes=300_000)) == 10
    file_counts = {
        row.partition: row.num_files for row in stored_table.files().collect()
    }
    assert 1 < file_counts.pop("2024-01-01") <= 3 and set(file_counts.values()) == {1}
    assert (
        stored_table.read().count() == 300_000
        and stored_table.read().exceptAll(sales_df).isEmpty()
    )
    assert compact(stored_table, file_bytes=300_000) == set()


def test_unpartitioned_table_is_fully_compacted(spark, tmp_path, sales):
    stored_table = StoredTable(spark, str(tmp_path))
    for batch_id in range(2):
        stored_table.append(sales, notes={"batch": batch_id})
    compact(stored_table)
    assert len(stored_table.read().inputFiles()) == 1 and stored_table.notes() == {
        "batch": 1
    }
    assert_same_rows(stored_table.read(), SALES * 2)


def test_append_split_by_column_writes_files_directly_to_date_partition(
    spark, tmp_path, configure
):
    configure(ROWS_PER_TASK_KEY, 100_000)
    stored_table = StoredTable(spark, str(tmp_path), BY_DAY_AND_REGION)
    sales_df = skewed_sales(spark)
    source_col = F.expr(
        "CASE WHEN region < '3' THEN 'large' WHEN region = '3' THEN '' END"
    )
    stored_table.append(
        sales_df.withColumns({"source": source_col, "sent_by": source_col}),
        apart_by="source",
    )

    entries = list(tmp_path.glob("data/*/sale_date=2024-01-01/[!.]*"))
    assert all(entry.is_file() for entry in entries)
    sources_per_file = [
        tuple(pq.ParquetFile(entry).read()["sent_by"].unique().to_pylist())
        for entry in entries
    ]
    assert_same_rows(sources_per_file, [("large",), ("large",), ("",), (None,)])
    assert (
        stored_table.read().count() == 300_000
        and stored_table.read().drop("sent_by").exceptAll(sales_df).isEmpty()
    )


def test_empty_append_split_by_column_creates_empty_table(spark, tmp_path, sales):
    stored_table = StoredTable(spark, str(tmp_path), BY_DAY_AND_REGION)
    stored_table.append(sales.limit(0), apart_by="seller")
    assert (
        stored_table.read().columns == sales.columns[:-1]
        and stored_table.read().isEmpty()
    )
