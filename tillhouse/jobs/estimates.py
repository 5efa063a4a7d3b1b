"""Approximate aggregation, sampling and machine learning jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs._shared import load_access_rules, build_fact_df
from tillhouse.learning import (
    anomalies,
    categories,
    discounts,
    forecast,
    roles,
    segments,
)
from tillhouse.operators import sketches
from tillhouse.operators.fact import price_sales
from tillhouse.plans.scratch import checkpoint
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.warehouse.catalog import Warehouse

FORECAST_HORIZON = forecast.ForecastHorizon(
    date(2024, 1, 1), date(2024, 6, 2), days_ahead=28
)


def approx_active_sellers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store a seller sketch per day and region, then merge them to estimate distinct sellers per month."""
    sketch_table = Warehouse.open(spark, location).state("daily_seller_sketches")
    sketch_table.replace(
        sketches.daily_seller_sketches(read_input(spark, data_dir, "staged_sales"))
    )
    return sketches.active_sellers(sketch_table.read())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of ticket size per region and category."""
    return sketches.estimate_ticket_quantiles(build_fact_df(spark, data_dir))


def approx_frequent_reads(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find frequent (principal, object) pairs in the read log without counting every pair."""
    return sketches.find_frequent_reads(
        read_input(spark, data_dir, "read_requests"), share
    )


def sampled_region_report(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Store a random sample of the fact table for exploration, and estimate the regional report from it."""
    sample_table = Warehouse.open(spark, location).state("fact_sample")
    sample_table.replace(
        price_sales(read_input(spark, data_dir, "staged_sales").sample(fraction, seed))
    )
    return sketches.estimate_by_region(sample_table.read(), fraction)


def region_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    horizon: forecast.ForecastHorizon = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast daily sales per region, and write a comparison with a flat baseline to the ``forecast_errors`` report."""
    forecast_df = checkpoint(
        forecast.forecast_sales(read_input(spark, data_dir, "staged_sales"), horizon)
    )
    Warehouse.open(spark, location).report("forecast_errors").replace(
        forecast.forecast_errors(forecast_df)
    )
    return forecast_df.drop("baseline_sales")


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    train_before: date = date(2024, 6, 1),
) -> DataFrame:
    """Predict each product's category from its name, to impute missing categories and classify new products.

    The model is saved for future deliveries. Its accuracy on later sales is written to the ``category_accuracy`` report.
    """
    labels_df = categories.count_labels(
        read_input(spark, data_dir, "staged_sales"), train_before
    )
    warehouse = Warehouse.open(spark, location)
    model_table = warehouse.state("category_model")
    model_table.replace(categories.train(labels_df))
    predictions_df = checkpoint(
        categories.predict(
            categories.count_missing_categories(labels_df), model_table.read()
        )
    )
    warehouse.report("category_accuracy").replace(
        categories.accuracy(predictions_df, labels_df)
    )
    return predictions_df


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of sale quantity on discount percentage for each category."""
    return discounts.fit_discount_response(read_input(spark, data_dir, "staged_sales"))


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by their bulk sale, discount and return rates."""
    return segments.segment_sellers(read_input(spark, data_dir, "staged_sales"))


def access_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each principal's daily read activity against its own baseline to detect account misuse."""
    reads_df = read_input(spark, data_dir, "read_requests")
    return anomalies.score_days(
        anomalies.aggregate_daily_activity(reads_df, load_access_rules(spark, data_dir))
    )


def role_mining(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Propose shared roles to replace per-principal grants and policies.

    The assignments and any remaining individual permissions are written to the ``role_assignments`` report.
    """
    input_dfs = read_inputs(
        spark, data_dir, "read_requests", "layer_grants", "row_policies"
    )
    assignments_table = Warehouse.open(spark, location).report("role_assignments")
    assignments_table.replace(
        roles.assign_roles(
            roles.get_required_permissions(
                *input_dfs, load_access_rules(spark, data_dir)
            )
        )
    )
    return roles.describe_roles(assignments_table.read())
