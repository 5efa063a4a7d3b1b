"""Forecast daily sales counts by region.

A single region's time series is too noisy, so weekly seasonality and trend are fitted on all regions
pooled. The shared curve is then scaled by each region's level and adjusted by its weekday and recent
lift factors, which shrink towards 1 when the region has few sales.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.scratch import checkpoint

_DAYS_PER_WEEK = 7
_RECENT_DAYS = 8 * _DAYS_PER_WEEK
# Prior strength: the number of sales at which the regional and pooled estimates have equal weight.
_PRIOR_SALES = 1000


@dataclass(frozen=True)
class ForecastHorizon:
    """A training window from ``first_day`` to ``last_day`` inclusive, followed by ``days_ahead`` forecast days."""

    first_day: date
    last_day: date
    days_ahead: int = 28

    @property
    def training_days(self) -> int:
        return (self.last_day - self.first_day).days + 1


def _fit_seasonal_trend(totals: np.ndarray, days_ahead: int) -> np.ndarray:
    """Fit a linear trend with multiplicative weekly seasonality.

    The result covers the training and forecast days, normalised so that the training days sum to 1.
    """
    days = np.arange(len(totals) + days_ahead)
    train_idx = days[: len(totals)]
    weekday = days % _DAYS_PER_WEEK
    trend = np.ones(len(days))
    seasonality = np.ones(_DAYS_PER_WEEK)
    for _ in range(3):
        weekday_sales = np.bincount(weekday[train_idx], totals, _DAYS_PER_WEEK) + 1
        seasonality = weekday_sales / (
            np.bincount(weekday[train_idx], trend[train_idx], _DAYS_PER_WEEK) + 1
        )
        coeffs = np.polyfit(
            train_idx,
            totals / seasonality[weekday[train_idx]],
            min(1, len(train_idx) - 1),
            w=np.sqrt(seasonality[weekday[train_idx]]),
        )
        trend = np.maximum(np.polyval(coeffs, days), 1e-9)
    curve = trend * seasonality[weekday]
    return curve / curve[train_idx].sum()


def forecast_sales(sales: DataFrame, horizon: ForecastHorizon) -> DataFrame:
    """Return ``actual_sales``, ``forecast_sales`` and ``baseline_sales`` per region and forecast day.

    The baseline is the region's mean daily sales count. No data after the training window leaks into the forecast.
    """
    num_train_days = horizon.training_days
    end_date = horizon.last_day + timedelta(days=horizon.days_ahead)
    day, sales_count = F.col("day"), F.col("count")
    daily_sales = checkpoint(
        sales.filter(
            F.col("region").isNotNull()
            & F.col("sale_date").between(horizon.first_day, end_date)
        )
        .groupBy(
            "region", F.datediff("sale_date", F.lit(horizon.first_day)).alias("day")
        )
        .count()
    )
    training = daily_sales.filter(day < num_train_days)
    totals = np.zeros(num_train_days)
    for day_idx, total in training.groupBy("day").agg(F.sum(sales_count)).collect():
        totals[day_idx] = total
    curve = _fit_seasonal_trend(totals, horizon.days_ahead)

    def smoothed_lift(day_filter: Column, expected_share: float) -> Column:
        observed = F.sum(F.when(day_filter, sales_count).otherwise(0))
        return (observed + _PRIOR_SALES) / (
            F.sum(sales_count) * float(expected_share) + _PRIOR_SALES
        )

    recent_start = max(0, num_train_days - _RECENT_DAYS)
    region_factors = training.groupBy("region").agg(
        F.sum(sales_count).alias("level"),
        smoothed_lift(
            day >= recent_start, curve[recent_start:num_train_days].sum()
        ).alias("recent_lift"),
        F.array(
            *[
                smoothed_lift(
                    day % _DAYS_PER_WEEK == w,
                    curve[w:num_train_days:_DAYS_PER_WEEK].sum(),
                )
                for w in range(_DAYS_PER_WEEK)
            ]
        ).alias("weekday_lift"),
    )
    future = region_factors.select(
        "*", F.posexplode(F.lit(curve[num_train_days:].tolist())).alias("step", "shape")
    )
    forecast = (
        F.col("level")
        * F.col("shape")
        * F.col("recent_lift")
        * F.get("weekday_lift", day % _DAYS_PER_WEEK)
    )
    return (
        future.withColumn("day", F.col("step") + num_train_days)
        .join(daily_sales, ["region", "day"], "left")
        .select(
            "region",
            F.date_add(F.lit(horizon.first_day), day).alias("sale_date"),
            F.coalesce(sales_count, F.lit(0)).alias("actual_sales"),
            forecast.alias("forecast_sales"),
            (F.col("level") / num_train_days).alias("baseline_sales"),
        )
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error (RMSE) of the forecast and of the baseline."""
    return forecast.agg(
        *[
            F.sqrt(
                F.avg(F.pow(F.col(f"{model}_sales") - F.col("actual_sales"), 2))
            ).alias(f"{model}_rmse")
            for model in ("forecast", "baseline")
        ]
    )
