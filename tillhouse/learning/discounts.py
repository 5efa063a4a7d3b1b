"""Linear regression of quantity sold on discount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_discount_response(sales: DataFrame, group_col: str = "category") -> DataFrame:
    """Fit ``quantity = intercept + slope * discount_pct`` by least squares for each group.

    Returns and out-of-range discounts are excluded. A group has at most 101 distinct discounts, so sales
    are pre-aggregated to exact sums per discount, and the line is fitted on the mean-centred aggregates.
    Slope and intercept are null for groups with only one distinct discount.
    """
    discount = F.col("discount_pct")
    sales_count = F.col("sales_at")
    total_quantity = F.col("quantity_at")
    window = Window.partitionBy(group_col)
    discount_totals = (
        sales.filter((F.col("quantity") > 0) & discount.between(0, 100))
        .groupBy(group_col, discount)
        .agg(
            F.count("*").alias("sales_at"),
            F.sum(F.col("quantity").cast("decimal(19,0)"))
            .cast("double")
            .alias("quantity_at"),
        )
        .withColumn(
            "mean_discount",
            F.sum(discount * sales_count).over(window)
            / F.sum(sales_count).over(window),
        )
        .withColumn(
            "mean_quantity",
            F.sum(total_quantity).over(window) / F.sum(sales_count).over(window),
        )
    )
    deviation = discount - F.col("mean_discount")
    cross_product_sum = F.sum(
        deviation * (total_quantity - sales_count * F.col("mean_quantity"))
    )
    slope = F.when(
        F.count("*") > 1,
        F.try_divide(cross_product_sum, F.sum(sales_count * deviation * deviation)),
    )
    return discount_totals.groupBy(group_col).agg(
        F.sum(sales_count).alias("num_sales"),
        slope.alias("slope"),
        (F.max("mean_quantity") - slope * F.max("mean_discount")).alias("intercept"),
    )
