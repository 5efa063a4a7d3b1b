"""Seller segmentation by k-means clustering on sales behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.scratch import checkpoint

BULK_QUANTITY = 10
FEATURE_COLUMNS = ("bulk_share", "discount_share", "return_share")


def compute_seller_features(sales: DataFrame) -> DataFrame:
    """Compute the share of each seller's rows that are bulk sales, discounted sales and returns."""
    conditions = (
        F.col("quantity") >= BULK_QUANTITY,
        F.col("discount_pct") > 0,
        F.col("quantity") < 0,
    )
    shares = [
        (F.count_if(cond) / F.count("*")).alias(name)
        for name, cond in zip(FEATURE_COLUMNS, conditions)
    ]
    return sales.filter(F.col("seller").isNotNull()).groupBy("seller").agg(*shares)


def segment_sellers(
    sales: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each seller's features and k-means ``segment``, numbered from 0 in sorted centroid order.

    K-means can converge to a poor local optimum, so it is fitted with ``num_runs`` different seeds and
    the model with the lowest training cost is used.
    """
    features = checkpoint(compute_seller_features(sales))
    if features.isEmpty():
        return features.withColumn("segment", F.lit(0))
    training = features.withColumn(
        "features", array_to_vector(F.array(*FEATURE_COLUMNS))
    )
    models = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3).fit(training)
        for seed in range(num_runs)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = F.array(
        *[
            sum(
                F.pow(F.col(name) - value, 2)
                for name, value in zip(FEATURE_COLUMNS, centroid)
            )
            for centroid in sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            )
        ]
    )
    return features.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )
