"""Sales reports over the fact table. Each report partially aggregates in the scan stage before shuffling."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import mean_sql, net_total, coalesce_zero, safe_divide
from tillhouse.model import MONEY_SUM, SUMMARY_KEY
from tillhouse.operators.fact import sale_total
from tillhouse.plans.groups import first_rows


def sale_measures() -> list[Column]:
    """Return the aggregates ``num_sales`` (row count) and ``total_sold`` (sum of totals, null if there are none)."""
    return [F.count("*").alias("num_sales"), F.sum("total").alias("total_sold")]


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the ``row_count`` of a table or view."""
    return df.agg(F.count("*").alias("row_count"))


def aggregate_sales_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Compute the sales count and amount sold per group."""
    return fact.groupBy(*keys).agg(*sale_measures())


def build_regional_report(fact: DataFrame) -> DataFrame:
    """Compute the sales count and amount sold per region, sorted by region."""
    return aggregate_sales_by(fact, "region").orderBy("region")


def summary_sql(source_table: str, keys: Sequence[str] = SUMMARY_KEY) -> str:
    """Return the SQL query that defines the sales summary over ``source_table``."""
    columns = ", ".join(keys)
    return (
        f"SELECT {columns}, count(*) AS num_sales, sum(total) AS total_sold, "
        f"{mean_sql('sum(total)', 'count(total)')} AS avg_ticket FROM {source_table} GROUP BY {columns}"
    )


def build_summary_state(
    fact: DataFrame, keys: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Build the additive summary state, storing the average's denominator ``num_totals`` instead of the average."""
    return fact.groupBy(*keys).agg(
        *sale_measures(), F.count("total").alias("num_totals")
    )


def state_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge rows from :func:`build_summary_state`."""
    return [
        F.sum("num_sales").alias("num_sales"),
        F.when(F.sum("num_totals") != 0, F.sum("total_sold"))
        .cast(MONEY_SUM)
        .alias("total_sold"),
        F.sum("num_totals").alias("num_totals"),
    ]


def with_avg_ticket(state: DataFrame) -> DataFrame:
    """Finalize rows from :func:`build_summary_state` by replacing ``num_totals`` with ``avg_ticket``."""
    return state.withColumn(
        "num_totals", F.expr(mean_sql("total_sold", "num_totals"))
    ).withColumnRenamed("num_totals", "avg_ticket")


def sales_summary(fact: DataFrame, keys: Sequence[str] = SUMMARY_KEY) -> DataFrame:
    """Compute the sales count, amount sold and average ticket per group."""
    return with_avg_ticket(build_summary_state(fact, keys))


def get_top_groups(
    summary: DataFrame,
    top_n: int = 5,
    order_by: str = "total_sold",
    keys: Sequence[str] = SUMMARY_KEY,
) -> DataFrame:
    """Return the ``top_n`` largest summary groups by ``order_by``, breaking ties on the grouping keys."""
    return summary.orderBy(F.desc_nulls_last(order_by), *keys).limit(top_n)


def build_summary_rollup(
    fact: DataFrame, keys: Sequence[str] = SUMMARY_KEY
) -> DataFrame:
    """Build the summary with a subtotal for every prefix of ``keys``; ``depth`` is the prefix length.

    Subtotals are rolled up from the finest-grained aggregates to avoid replicating fact rows for each level.
    """
    depth = (len(keys) - F.bit_count(F.grouping_id())).alias("depth")
    rollup_df = (
        build_summary_state(fact, keys)
        .rollup(*keys)
        .agg(depth, *state_merge_aggregates())
    )
    return with_avg_ticket(rollup_df).select(
        "depth", *keys, "num_sales", "total_sold", "avg_ticket"
    )


def get_top_sellers(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each region's top sellers by amount, with their rank (``place``) and ``share`` of the region total.

    The region total is ranked as the first row of its group, which avoids a second scan and a join.
    """
    totals = (
        aggregate_sales_by(fact, "region", "seller")
        .groupingSets([["region", "seller"], ["region"]], "region", "seller")
        .agg(
            (F.grouping("seller") == 1).alias("is_region"),
            F.sum("num_sales").alias("num_sales"),
            F.sum("total_sold").cast(MONEY_SUM).alias("total_sold"),
        )
        .filter(
            F.col("is_region")
            | (F.col("seller").isNotNull() & F.col("total_sold").isNotNull())
        )
    )
    ranked = first_rows(
        totals,
        ["region"],
        [F.desc("is_region"), F.desc("total_sold"), F.asc("seller")],
        top_n + 1,
    )
    region_total = F.first("total_sold").over(
        Window.partitionBy("region").orderBy("place")
    )
    return (
        ranked.withColumn("share", safe_divide(F.col("total_sold"), region_total))
        .filter(~F.col("is_region"))
        .select(
            "region",
            (F.col("place") - 1).alias("place"),
            "seller",
            "num_sales",
            "total_sold",
            "share",
        )
    )


def compute_monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute each region's monthly totals and growth over the previous calendar month."""
    dated_sales = fact.filter(F.col("sale_date").isNotNull())
    monthly_totals = (
        build_summary_state(dated_sales, ["region", "sale_date"])
        .groupBy("region", F.trunc("sale_date", "month").alias("month_start"))
        .agg(*state_merge_aggregates())
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    previous_total = F.max("total_sold").over(
        Window.partitionBy("region").orderBy(month_index).rangeBetween(-1, -1)
    )
    growth = safe_divide(F.col("total_sold") - previous_total, F.abs(previous_total))
    return monthly_totals.drop("num_totals").withColumns(
        {"previous_total": previous_total, "growth": growth}
    )


def compute_discount_cost(sales: DataFrame) -> DataFrame:
    """Compute the discount amount per region and category, excluding sales with a null gross or net total."""
    gross = net_total(F.col("quantity"), F.col("unit_price"), F.lit(0))
    amounts = sales.select(
        "region",
        "category",
        "discount_pct",
        sale_total().alias("total"),
        gross.alias("gross"),
    )
    is_priced = F.col("total").isNotNull() & F.col("gross").isNotNull()
    return (
        amounts.groupBy("region", "category")
        .agg(
            F.count_if(is_priced).alias("num_sales"),
            F.count_if(is_priced & (F.col("discount_pct") > 0)).alias(
                "discounted_sales"
            ),
            F.sum(F.when(is_priced, F.col("gross"))).alias("gross_amount"),
            F.sum(F.when(is_priced, F.col("total"))).alias("total_sold"),
        )
        .filter(F.col("num_sales") > 0)
        .withColumn(
            "discount_amount",
            (F.col("gross_amount") - F.col("total_sold")).cast(MONEY_SUM),
        )
    )


def build_period_report(
    fact: DataFrame, region: str, start_date: date, end_date: date
) -> DataFrame:
    """Report one region's sales for every day in an inclusive date range, with a running total.

    On a stored fact table, the date filter prunes partitions and the region filter skips pages within them.
    """
    daily_sales = aggregate_sales_by(
        fact.filter(
            F.col("sale_date").between(start_date, end_date)
            & (F.col("region") == region)
        ),
        "sale_date",
    )
    date_spine = fact.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("sale_date"))
    return date_spine.join(daily_sales, "sale_date", "left").select(
        "sale_date",
        F.coalesce("num_sales", F.lit(0)).alias("num_sales"),
        coalesce_zero(F.col("total_sold")).alias("total_sold"),
        coalesce_zero(F.sum("total_sold").over(Window.orderBy("sale_date"))).alias(
            "running_total"
        ),
    )
