"""Approximate reports built from bounded-size sketches."""

from decimal import Decimal
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.model import MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_REGISTER_BITS = 14
# At this size a KLL sketch has a rank error below 0.15% with 99% confidence.
_KLL_SIZE = 2000
_MERGE_GROUPS = 256


def daily_seller_sketches(sales: DataFrame) -> DataFrame:
    """Compute the sales count and a mergeable HyperLogLog sketch of sellers per day and region."""
    # Hash sellers first because the sketch ignores empty strings, which are valid seller values.
    seller_hash = F.when(F.col("seller").isNotNull(), F.xxhash64("seller"))
    return sales.groupBy("sale_date", "region").agg(
        F.count("*").alias("num_sales"),
        F.hll_sketch_agg(seller_hash, _HLL_REGISTER_BITS).alias("sellers"),
    )


def active_sellers(daily_sketches: DataFrame, period: str = "month") -> DataFrame:
    """Merge daily sketches to estimate each region's distinct sellers per week, month, quarter or year."""
    return daily_sketches.groupBy(
        "region", F.trunc("sale_date", period).alias(f"{period}_start")
    ).agg(
        F.sum("num_sales").alias("num_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("active_sellers"),
    )


def estimate_ticket_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 ticket sizes per region and category. Each estimate is an observed value."""
    sketch = F.kll_sketch_agg_bigint((F.col("total") * 100).cast("bigint"), _KLL_SIZE)
    group_sketches = fact.groupBy("region", "category").agg(
        F.count("total").alias("num_tickets"), sketch.alias("sketch")
    )
    quantiles = [
        (
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
            * F.lit(Decimal("0.01"))
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return group_sketches.filter(F.col("num_tickets") > 0).select(
        "region", "category", "num_tickets", *quantiles
    )


def find_frequent_reads(reads: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find (principal, object) pairs that account for more than ``min_share`` of the log, in one pass.

    Frequent-items sketches are merged in two stages, so no task receives a sketch from every partition.
    The estimation error is under a tenth of ``min_share``, and pairs below 80% of ``min_share`` are never returned.
    """
    pair = F.to_json(F.struct("principal", "object_name"))
    pairs = reads.dropna(subset=["principal", "object_name"]).select(
        pair.alias("pair"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    max_items_tracked = ceil(40 / min_share)
    top_k = ceil(1.25 / min_share)
    merged = (
        pairs.groupBy("merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit(True))
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_pairs = merged.select(
        "n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    return top_pairs.filter(F.col("count") >= 0.9 * min_share * F.col("n")).select(
        F.json_tuple("item", "principal", "object_name").alias(
            "principal", "object_name"
        ),
        F.col("count").alias("est_rows"),
    )


def estimate_by_region(sample: DataFrame, fraction: float) -> DataFrame:
    """Estimate the regional report from fact rows sampled with probability ``fraction``."""
    weight = F.lit(round(1 / Decimal(str(fraction)), 6))
    return sample.groupBy("region").agg(
        F.round(F.count("*") * weight).cast("bigint").alias("est_sales"),
        coalesce_zero(F.sum("total") * weight).alias("est_total"),
    )
