"""Predict a product's category from the words in its name.

The model is a DataFrame of word, category and weight, so it scales with the vocabulary. As in naive
Bayes, each weight is the smoothed log count of the category's products that contain the word. The
prediction is the category with the highest total weight.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.groups import first_rows
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

_SMOOTHING = 0.2
# Zero-weight sentinel token added to every name, so predictions fall back to the most common category.
_ANY_PRODUCT = ""


def _words(product_col: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(product_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def count_labels(sales: DataFrame, train_before: date) -> DataFrame:
    """Count the sales per product, category and ``is_training``, which is null for undated sales.

    This is the only scan of the sales; training, prediction and scoring all work on the counts.
    """
    is_training = (F.col("sale_date") < train_before).alias("is_training")
    return checkpoint(
        sales.dropna(subset=["product"])
        .groupBy("product", "category", is_training)
        .count()
    )


def count_missing_categories(label_counts: DataFrame) -> DataFrame:
    """Count each product's sales with a null category as ``missing_rows``."""
    missing_count = F.sum(
        F.when(F.col("category").isNull(), F.col("count")).otherwise(0)
    )
    return label_counts.groupBy("product").agg(missing_count.alias("missing_rows"))


def train(label_counts: DataFrame) -> DataFrame:
    """Fit the model on the training split of :func:`count_labels`.

    Each product is counted once, under its most frequent category, so high-volume products and
    mislabelled sales do not skew the weights.
    """
    labelled = label_counts.filter(F.col("is_training") & F.col("category").isNotNull())
    products = first_rows(labelled, ["product"], [F.desc("count"), F.asc("category")])
    word_weights = (
        products.select(F.explode(_words("product")).alias("word"), "category")
        .groupBy("word", "category")
        .agg(F.log1p(F.count("*") / _SMOOTHING).alias("weight"))
    )
    most_common = (
        products.groupBy("category")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("n"), "category")
        .limit(1)
    )
    return word_weights.union(
        most_common.select(F.lit(_ANY_PRODUCT), "category", F.lit(0.0))
    )


def predict(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to a DataFrame of distinct products. It is null only if the model is empty."""
    words = products.select(
        "product",
        F.explode(F.array_append(_words("product"), _ANY_PRODUCT)).alias("word"),
    )
    scores = (
        lookup_join(words, model, ["word"], "inner")
        .groupBy("product", "category")
        .agg(F.round(F.sum("weight"), 9).alias("score"))
    )
    best = first_rows(scores, ["product"], [F.desc("score"), F.asc("category")])
    return products.join(
        best.select("product", F.col("category").alias("predicted_category")),
        "product",
        "left",
    )


def accuracy(predictions: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Return one row with the accuracy on held-out sales, overall and for products unseen in training."""
    labelled = label_counts.filter(F.col("category").isNotNull())
    seen_products = (
        labelled.filter("is_training")
        .select("product", F.lit(True).alias("is_trained"))
        .distinct()
    )
    scored = (
        labelled.filter(~F.col("is_training"))
        .join(predictions, "product")
        .join(seen_products, "product", "left")
    )
    num_correct = F.when(
        F.col("category") == F.col("predicted_category"), F.col("count")
    ).otherwise(0)
    is_new = F.col("is_trained").isNull()
    return scored.agg(
        F.sum("count").alias("num_sales"),
        (F.sum(num_correct) / F.sum("count")).alias("accuracy"),
        (
            F.sum(F.when(is_new, num_correct)) / F.sum(F.when(is_new, F.col("count")))
        ).alias("new_product_accuracy"),
    )
