"""Data quality checks on staged sales, run before the fact table is built."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.money import coalesce_zero, to_money
from tillhouse.functions.sql_text import quote_name
from tillhouse.model import SALE_COLUMNS
from tillhouse.operators.fact import sale_total
from tillhouse.operators.reports import aggregate_sales_by
from tillhouse.plans.groups import first_rows, scan_groups
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.inputs import literal_frame


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact counts of rows, nulls, distinct values and empty or padded strings per column, in one scan.

    The input is unpivoted into narrow rows with one value column per data type, so values are compared
    in their original type and duplicates are partially aggregated before the shuffle.
    """
    data_types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    value_columns = {data_type: f"value_{i}" for i, data_type in enumerate(data_types)}

    def build_value_struct(column_index: int, name: str) -> Column:
        column_type = df.schema[name].dataType
        values = [
            (F.col(name) if t == column_type else F.lit(None).cast(t)).alias(alias)
            for t, alias in value_columns.items()
        ]
        return F.struct(F.lit(column_index).alias("column_no"), *values)

    unpivoted = df.select(
        F.inline(
            F.array(*[build_value_struct(i, name) for i, name in enumerate(df.columns)])
        )
    )
    string_value = F.col(value_columns[StringType()])
    is_not_null = F.greatest(
        F.lit(False), *[F.col(name).isNotNull() for name in value_columns.values()]
    )
    is_empty_or_padded = (
        (string_value == "") | string_value.startswith(" ") | string_value.endswith(" ")
    )
    counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.get(F.lit(df.columns), "column_no").alias("column_name"))
        .agg(
            F.sum("copies").alias("num_rows"),
            F.sum(F.when(~is_not_null, F.col("copies"))).alias("num_nulls"),
            F.count_if(is_not_null).alias("num_distinct"),
            F.sum(F.when(is_empty_or_padded, F.col("copies"))).alias("num_untidy"),
        )
    )
    is_string_column = F.col("column_name").isin(
        [name for name, type_name in df.dtypes if type_name == "string"]
    )
    column_names_df = literal_frame(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    profile = column_names_df.join(counts, "column_name", "left")
    return profile.fillna(0).withColumn(
        "num_untidy", F.when(is_string_column, F.col("num_untidy"))
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find duplicate sale ids, with their distinct version count and the amount added by exact duplicates.

    Ids are counted first, so full rows are compared only for the few duplicated ids.
    """
    duplicate_ids = (
        sales.groupBy("sale_id").count().where(F.col("count") > 1).select("sale_id")
    )
    duplicate_sales = lookup_join(sales, duplicate_ids, ["sale_id"], "left_semi")
    versions = duplicate_sales.groupBy(*SALE_COLUMNS).agg(F.count("*").alias("copies"))
    duplicated_amount = F.when(
        F.col("copies") > 1, sale_total() * (F.col("copies") - 1).cast("decimal(19,0)")
    )
    return versions.groupBy("sale_id").agg(
        F.sum("copies").alias("num_rows"),
        F.count("*").alias("num_versions"),
        coalesce_zero(F.sum(duplicated_amount)).alias("copied_amount"),
    )


def find_spelling_variants(fact: DataFrame, column: str = "region") -> DataFrame:
    """Find spellings that differ from the most frequent one only in padding, case or Unicode form."""

    # Spark has no Unicode normalization. The UDF processes each distinct spelling once, rather than each sale.
    @F.pandas_udf("string")
    def normalize_spelling(spelling: pd.Series) -> pd.Series:
        return spelling.str.strip(" ").str.lower().str.normalize("NFC")

    canonical_column = f"usual_{column}"
    spellings = checkpoint(
        aggregate_sales_by(fact.where(F.col(column).isNotNull()), column).withColumn(
            "plain_form", normalize_spelling(column)
        )
    )
    canonical_spellings = first_rows(
        spellings, ["plain_form"], [F.desc("num_sales"), F.asc(column)]
    )
    return (
        lookup_join(
            spellings,
            canonical_spellings.select(
                "plain_form", F.col(column).alias(canonical_column)
            ),
            ["plain_form"],
        )
        .where(F.col(column) != F.col(canonical_column))
        .select(column, canonical_column, "num_sales", "total_sold")
    )


def compute_median_prices(prices: DataFrame) -> DataFrame:
    """Compute the exact lower median of each product's positive prices from counts per distinct price."""
    counts = (
        prices.where(F.col("unit_price") > 0)
        .groupBy("product", "unit_price")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = scan_groups(
        counts, ["product"], ["unit_price"], weight=F.col("copies")
    )
    median_rank = F.shiftright(F.col("group_size") + 1, 1)
    return cumulative_counts.where(
        median_rank.between(F.col("position") - F.col("copies") + 1, F.col("position"))
    ).select("product", F.col("unit_price").alias("usual_price"))


def find_price_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Find sales priced above ``factor`` times their product's median price, or below ``1 / factor`` of it."""
    prices = sales.where(F.col("product").isNotNull()).select(
        "sale_id", "product", to_money(F.col("unit_price")).alias("unit_price")
    )
    price = F.col("unit_price")
    median_price = F.col("usual_price")
    return lookup_join(
        prices, compute_median_prices(prices), ["product"], "inner"
    ).where((price > median_price * factor) | (price * factor < median_price))


def compute_control_totals(
    df: DataFrame, group_column: str, labels: Sequence[str]
) -> DataFrame:
    """Compute totals per group and column to reconcile a load with its source. ``labels`` names the columns in order.

    ``control_total`` sums double and bigint values or string lengths, and is null for other types.
    """

    def build_column_stats(field: StructField, label: str) -> Column:
        value = F.col(quote_name(field.name))
        type_name = field.dataType.simpleString()
        measure_by_type = {
            "string": F.char_length(value),
            "double": value,
            "bigint": value.cast("decimal(28, 0)"),
        }
        return F.struct(
            F.lit(label).alias("column_name"),
            F.lit(type_name).alias("data_type"),
            F.count("*").alias("num_rows"),
            F.count(value).alias("num_values"),
            (
                F.sum(measure_by_type[type_name])
                if type_name in measure_by_type
                else F.lit(None)
            )
            .cast("double")
            .alias("control_total"),
        )

    grouped = (
        df.groupBy(quote_name(group_column))
        .agg(F.array(*map(build_column_stats, df.schema, labels)))
        .toDF("key", "figures")
    )
    return grouped.select(F.col("key").alias(group_column), F.inline("figures"))
