"""Sales reports and data quality checks, computed directly from the staged sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs._shared import build_fact_df
from tillhouse.model import FACT_SALES
from tillhouse.operators import quality, reports
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse import build
from tillhouse.warehouse.catalog import Warehouse


def net_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's exact net total after its percentage discount."""
    return build_fact_df(spark, data_dir).select(
        "sale_id", "quantity", "unit_price", "discount_pct", "total"
    )


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales count and revenue per region, ordered by region."""
    return reports.build_regional_report(build_fact_df(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, amount and average ticket per region, category and seller, served as ``global_temp.sales_summary``."""
    summary_df = spark.sql(
        reports.summary_sql("{fact}"), fact=build_fact_df(spark, data_dir)
    )
    summary_df.createOrReplaceGlobalTempView("sales_summary")
    return spark.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.sales_summary"
    )


def top_sales_groups(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the summary groups with the highest revenue."""
    return reports.get_top_groups(
        reports.sales_summary(build_fact_df(spark, data_dir)), count
    )


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the sales summary with (region, category) subtotals, region subtotals and a grand total."""
    return reports.build_summary_rollup(build_fact_df(spark, data_dir))


def top_sellers_per_region(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each region's top sellers and their share of its revenue."""
    return reports.get_top_sellers(build_fact_df(spark, data_dir), count)


def monthly_region_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth per region."""
    return reports.compute_monthly_growth(build_fact_df(spark, data_dir))


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost to discounts per region and category."""
    return reports.compute_discount_cost(read_input(spark, data_dir, "staged_sales"))


def region_period_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    region: str = "Velmarca",
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Write the fact table, then report one region's daily sales, pruning partitions outside the date range."""
    warehouse = Warehouse.open(spark, location)
    build.write_fact(warehouse, read_input(spark, data_dir, "staged_sales"))
    return reports.build_period_report(
        warehouse.table(FACT_SALES), region, first_day, last_day
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column with counts of null, distinct, and empty or untrimmed values."""
    return quality.profile_columns(read_input(spark, data_dir, "staged_sales"))


def repeated_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale IDs in staging and the revenue overstated by exact duplicate rows."""
    return quality.find_duplicate_sales(read_input(spark, data_dir, "staged_sales"))


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region spelling variants, which split report groups and fail to match region policies."""
    return quality.find_spelling_variants(build_fact_df(spark, data_dir), "region")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales priced over 10x or under a tenth of the product's median, e.g. due to a missing decimal point."""
    return quality.find_price_outliers(read_input(spark, data_dir, "staged_sales"))
