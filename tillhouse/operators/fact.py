"""Transform staged sales into fact table rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import net_total, to_money

PROCESSED_AT = "_processed_at"
_TOTAL_INPUT_COLUMNS = ("quantity", "unit_price", "discount_pct")


def sale_total() -> Column:
    """Return an expression for the net total of a sale."""
    return net_total(*map(F.col, _TOTAL_INPUT_COLUMNS))


def with_total(df: DataFrame) -> DataFrame:
    """Add ``total`` if it is missing and its input columns are present; otherwise return ``df`` unchanged."""
    should_add_total = "total" not in df.columns and set(_TOTAL_INPUT_COLUMNS) <= set(
        df.columns
    )
    return df.withColumn("total", sale_total()) if should_add_total else df


def price_sales(sales: DataFrame) -> DataFrame:
    """Round ``unit_price`` to cents and add the net ``total`` to each sale."""
    return sales.withColumns(
        {"unit_price": to_money(F.col("unit_price")), "total": sale_total()}
    )


def with_processed_at(df: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Add the same processing timestamp to every row: ``processed_at``, or the job start time by default."""
    return df.withColumn(
        PROCESSED_AT,
        F.current_timestamp() if processed_at is None else F.lit(processed_at),
    )


def to_fact(sales: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Convert sales to fact table rows, without filtering or deduplicating them."""
    return with_processed_at(price_sales(sales), processed_at)
