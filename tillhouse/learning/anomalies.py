"""Anomaly detection on each principal's daily read activity.

Each day is scored against a leave-one-out baseline of the principal's other days, so an outlier cannot
inflate its own baseline. For principals with little history, the baseline shrinks towards the global one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_day, utc_hour_of_day
from tillhouse.model import ALLOWED
from tillhouse.operators.audit import AccessRules
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

SIGNALS = ("num_requests", "unfamiliar_objects", "refused_requests", "night_requests")
WORKING_HOURS = (6, 21)

# Weight of the global prior, in days of the principal's own history.
_PRIOR_DAYS = 3
_MIN_VARIANCE = 0.1


def aggregate_daily_activity(reads: DataFrame, rules: AccessRules) -> DataFrame:
    """Aggregate the signals by principal and UTC ``day``.

    An object is unfamiliar if the principal requested it on only one day.
    """
    requests = reads.filter(F.col("principal").isNotNull()).select(
        "request_id", "requested_at", "principal", "object_name"
    )
    daily_object_counts = checkpoint(
        rules.judge(requests.distinct(), reads)
        .groupBy("principal", "object_name", utc_day("requested_at").alias("day"))
        .agg(
            F.count("*").alias("num_requests"),
            F.count_if(F.col("outcome") != ALLOWED).alias("refused_requests"),
            F.count_if(~utc_hour_of_day("requested_at").between(*WORKING_HOURS)).alias(
                "night_requests"
            ),
        )
    )
    unfamiliar_objects = (
        daily_object_counts.groupBy("principal", "object_name")
        .agg(F.min("day").alias("day"), F.count("*").alias("unfamiliar_objects"))
        .filter(F.col("unfamiliar_objects") == 1)
    )
    return (
        daily_object_counts.unionByName(unfamiliar_objects, allowMissingColumns=True)
        .groupBy("principal", "day")
        .agg(*[F.coalesce(F.sum(signal), F.lit(0)).alias(signal) for signal in SIGNALS])
    )


def score_days(activity: DataFrame) -> DataFrame:
    """Add each day's anomaly ``score`` and its largest contributor, ``main_signal``.

    Each signal is log-transformed and converted to a z-score against the principal's baseline, floored at 0.
    The score is the L2 norm of the z-scores: 0 if no signal exceeds its baseline, and above about 6 for a
    strong anomaly.
    """
    activity = checkpoint(activity)
    moments = {
        f"{signal}_{power}": F.pow(F.log1p(signal), power)
        for signal in SIGNALS
        for power in (1, 2)
    }
    global_moments = activity.agg(
        *[F.avg(value).alias(name) for name, value in moments.items()]
    ).collect()[0]
    principal_stats = activity.groupBy("principal").agg(
        F.count("*").alias("num_days"),
        *[F.sum(value).alias(name) for name, value in moments.items()],
    )

    def baseline_moment(name: str) -> Column:
        leave_one_out_sum = F.col(name) - moments[name]
        return (leave_one_out_sum + _PRIOR_DAYS * (global_moments[name] or 0.0)) / (
            F.col("num_days") - 1 + _PRIOR_DAYS
        )

    def clipped_z_score(signal: str) -> Column:
        mean = baseline_moment(f"{signal}_1")
        variance = (
            F.greatest(baseline_moment(f"{signal}_2") - mean * mean, F.lit(0.0))
            + _MIN_VARIANCE
        )
        return F.greatest((F.log1p(signal) - mean) / F.sqrt(variance), F.lit(0.0))

    scored = lookup_join(activity, principal_stats, ["principal"]).withColumns(
        {f"{s}_excess": clipped_z_score(s) for s in SIGNALS}
    )
    z_scores = {signal: F.col(f"{signal}_excess") for signal in SIGNALS}
    score = F.sqrt(sum(value * value for value in z_scores.values()))
    largest = F.greatest(
        *[
            F.struct(value.alias("excess"), F.lit(s).alias("signal"))
            for s, value in z_scores.items()
        ]
    )
    return scored.select(
        *activity.columns,
        F.round(score, 6).alias("score"),
        F.when(score > 0, largest["signal"]).alias("main_signal"),
    )
