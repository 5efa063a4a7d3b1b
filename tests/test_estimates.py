"""Sketches and models stay within their error bounds, measured against exact results."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, floor, isfinite, sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import CATALOG, FACT, SUMMARY
from tests.support import as_tuples, assert_same_rows, at, make_df
from tillhouse import model
from tillhouse.jobs import estimates
from tillhouse.jobs.warehouse_sql import FACT_ROWS
from tillhouse.learning import anomalies, categories, forecast, roles
from tillhouse.operators import sketches
from tillhouse.operators.audit import AccessRules
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse.catalog import Warehouse

TRAINING_FILTER = "sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-02'"
LABELLED_FILTER = "product IS NOT NULL AND category IS NOT NULL"


def test_approx_distinct_sellers_are_within_error_bound(spark, tables):
    exact = {
        (region, month): counts
        for region, month, *counts in tables.rows(
            "SELECT region, date_trunc('month', sale_date)::DATE, count(*), count(DISTINCT seller) "
            "FROM staged_sales GROUP BY ALL"
        )
    }
    estimated = as_tuples(estimates.approx_active_sellers(spark, tables.dir))
    assert len(estimated) == len(exact)
    for region, month, num_sales, approx_sellers in estimated:
        exact_sales, exact_sellers = exact[region, month]
        assert num_sales == exact_sales
        assert abs(approx_sellers - exact_sellers) <= 0.05 * exact_sellers


def test_quantiles_are_observed_values_within_rank_error(spark, tables):
    ticket_totals = tables.rows(
        f"SELECT region, category, list(total ORDER BY total) FROM ({FACT_ROWS}) WHERE total IS NOT NULL GROUP BY ALL"
    )
    estimated = {
        row[:2]: row[2:]
        for row in as_tuples(estimates.approx_ticket_quantiles(spark, tables.dir))
    }
    assert len(estimated) == len(ticket_totals)
    for region, category, totals in ticket_totals:
        count, *quantiles = estimated[region, category]
        assert count == len(totals)
        for rank, value in zip(sketches.QUANTILES.values(), quantiles):
            assert (
                value
                in totals[
                    max(0, floor((rank - 0.005) * count) - 1) : ceil(
                        (rank + 0.005) * count
                    )
                ]
            )


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    num_rows = 400_000
    fact_df = spark.range(num_rows).selectExpr(
        "'r' AS region", "'c' AS category", "CAST(id AS DECIMAL(18, 2)) AS total"
    )
    estimated = sketches.estimate_ticket_quantiles(fact_df).first()
    assert all(
        abs(float(estimated[name]) - rank * num_rows) <= 0.005 * num_rows
        for name, rank in sketches.QUANTILES.items()
    )


def assert_heavy_hitters(rows: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimated = {row[:2]: row[2] for row in rows}
    assert len(estimated) == len(rows)
    assert {
        pair for pair, count in exact_counts.items() if count > 0.005 * total
    } <= set(estimated)
    for pair, estimate in estimated.items():
        assert (
            exact_counts[pair] >= 0.004 * total
            and abs(estimate - exact_counts[pair]) <= 0.001 * total
        )


def test_frequent_reads_are_within_error_bound(spark, tables):
    pairs = [
        pair
        for pair in tables.rows("SELECT principal, object_name FROM read_requests")
        if None not in pair
    ]
    assert_heavy_hitters(
        as_tuples(estimates.approx_frequent_reads(spark, tables.dir)), Counter(pairs)
    )


def test_frequent_reads_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    reads_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 132 = 1 THEN 'a,\"b' WHEN id % 198 = 2 THEN 'just above' "
        "WHEN id % 252 = 5 THEN 'just below' ELSE CAST(id AS STRING) END AS principal",
        "'' AS object_name",
    )
    assert_heavy_hitters(
        as_tuples(sketches.find_frequent_reads(reads_df)), Counter(as_tuples(reads_df))
    )


def test_sampled_report_is_within_standard_error_bounds(spark, tables):
    estimated = {
        row[0]: row[1:]
        for row in as_tuples(estimates.sampled_region_report(spark, tables.dir))
    }
    z_scores = []
    for region, count, amount, sum_squares in tables.rows(
        f"SELECT region, count(*), coalesce(sum(total), 0), sum(total::DOUBLE ** 2) FROM ({FACT_ROWS}) GROUP BY ALL"
    ):
        approx_count, approx_amount = estimated.get(region, (0, 0))
        count_z_score = abs(approx_count - count) / (3 * sqrt(count))
        z_scores.append(
            max(
                count_z_score,
                float(abs(approx_amount - amount)) / (3 * sqrt(sum_squares or 1)),
            )
        )
    assert all(z_score <= 8 for z_score in z_scores)
    assert sum(z_score <= 4 for z_score in z_scores) >= 0.9 * len(z_scores)


def test_forecast_covers_all_training_regions_and_beats_mean_baseline(
    spark, tables, tmp_path
):
    counts_sql = f"SELECT region, count(*) FROM staged_sales WHERE region IS NOT NULL AND {TRAINING_FILTER} GROUP BY region"
    train_counts = dict(tables.rows(counts_sql))
    actual_counts = Counter(tables.rows("SELECT region, sale_date FROM staged_sales"))
    rows = as_tuples(estimates.region_sales_forecast(spark, tables.dir, str(tmp_path)))
    forecast_dates = [date(2024, 6, 3) + timedelta(days=offset) for offset in range(28)]
    expected = [
        (region, day, actual_counts[region, day])
        for region in train_counts
        for day in forecast_dates
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(isfinite(row[3]) and row[3] >= 0 for row in rows)
    if sum(train_counts.values()) >= 1000:
        rmse = sqrt(
            np.mean([(actual - predicted) ** 2 for _, _, actual, predicted in rows])
        )
        baseline_rmse = sqrt(
            np.mean(
                [
                    (actual - train_counts[region] / 154) ** 2
                    for region, _, actual, _ in rows
                ]
            )
        )
        assert (
            rmse
            <= (0.8 if sum(train_counts.values()) >= 30_000 else 1.05) * baseline_rmse
        )
        reported = (
            Warehouse.open(spark, str(tmp_path))
            .report("forecast_errors")
            .read()
            .first()
        )
        assert tuple(reported) == pytest.approx((rmse, baseline_rmse))


def test_forecast_does_not_leak_holdout_data(spark, sample_tables):
    sales_df = read_input(spark, sample_tables.dir, "staged_sales")
    with_holdout_df, without_holdout_df = (
        forecast.forecast_sales(df, estimates.FORECAST_HORIZON)
        for df in (sales_df, sales_df.filter(TRAINING_FILTER))
    )
    assert_same_rows(
        with_holdout_df.drop("actual_sales"), without_holdout_df.drop("actual_sales")
    )
    rmse, baseline_rmse = forecast.forecast_errors(with_holdout_df).first()
    assert rmse <= 0.8 * baseline_rmse


def test_category_prediction_generalizes_to_holdout_sales_and_unseen_products(
    spark, tables
):
    rows = as_tuples(estimates.category_prediction(spark, tables.dir))
    null_counts_sql = "SELECT product, count(*) - count(category) FROM staged_sales WHERE product IS NOT NULL GROUP BY 1"
    assert_same_rows([row[:2] for row in rows], tables.rows(null_counts_sql))

    predicted = {product: category for product, _, category in rows}
    sql_prefix = f"SELECT product, category FROM staged_sales WHERE {LABELLED_FILTER} AND sale_date"
    training = tables.rows(f"{sql_prefix} < DATE '2024-06-01'")
    holdout = tables.rows(f"{sql_prefix} >= DATE '2024-06-01'")
    assert set(predicted.values()) <= {category for _, category in training}
    if len(training) >= 1000:
        seen = {product for product, _ in training}
        assert (
            np.mean([predicted[product] == category for product, category in holdout])
            >= 0.9
        )
        assert (
            np.mean(
                [
                    predicted[product] == category
                    for product, category in holdout
                    if product not in seen
                ]
            )
            >= 0.75
        )


def test_predicts_majority_class_for_unknown_tokens_and_null_for_empty_model(spark):
    training = [
        ("Red Saw", "Tools", True, 1),
        ("Big Saw", "Tools", True, 1),
        ("Red Rose", "Garden", True, 9),
    ]
    holdout = [("White Rose", "Paint", False, 99), ("Pink Rose", "Paint", None, 99)]
    sales_df = make_df(
        spark,
        training + holdout,
        "product string, category string, is_training boolean, count bigint",
    )
    products_df = make_df(spark, [("white ROSE",), ("???",), ("",)], "product string")
    expected = [("white ROSE", "Garden"), ("???", "Tools"), ("", "Tools")]
    assert_same_rows(
        categories.predict(products_df, categories.train(sales_df)), expected
    )
    assert_same_rows(
        categories.predict(products_df, categories.train(sales_df.limit(0))),
        [(p, None) for p, _ in expected],
    )


def test_seller_clusters_are_compact_and_converged(spark, tables):
    rows = as_tuples(estimates.seller_segments(spark, tables.dir))
    conditions = ("quantity >= 10", "discount_pct > 0", "quantity < 0")
    features_sql = ", ".join(
        f"count(*) FILTER ({condition}) / count(*)" for condition in conditions
    )
    expected = tables.rows(
        f"SELECT seller, {features_sql} FROM staged_sales WHERE seller IS NOT NULL GROUP BY seller"
    )
    assert_same_rows([row[:4] for row in rows], expected)
    if rows:
        points = np.array([row[1:4] for row in rows])
        segments = np.array([row[4] for row in rows])
        assert set(segments) <= {0, 1, 2, 3}
        distances = {
            s: ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in set(segments)
        }
        assigned_distances = np.array(
            [distances[segment][index] for index, segment in enumerate(segments)]
        )
        assert (
            np.mean(assigned_distances <= np.min(list(distances.values()), axis=0))
            >= 0.95
        )
        assert (
            assigned_distances.sum()
            <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def test_off_hours_catalog_scan_is_anomalous_but_nightly_batch_is_not(spark):
    # Synthetic read log: ten daytime readers, a nightly batch job, and one injected scan of the whole catalog.
    timestamps = [at("03-01 10:00") + timedelta(days=day) for day in range(20)]
    reads = [
        (ts, f"reader{n}", SUMMARY)
        for n in range(10)
        for ts in timestamps
        for _ in range(1 + ts.day % 3)
    ]
    reads += [
        (ts - timedelta(hours=8), "batch", FACT) for ts in timestamps for _ in range(18)
    ]
    reads += [(at("03-25 02:00"), "reader3", name) for name, *_ in CATALOG] + [
        (at("03-02 10:00"), None, None)
    ]
    log_df = make_df(
        spark,
        [(request_id, *read, None) for request_id, read in enumerate(reads)] * 2,
        model.READ_SCHEMA,
    )
    base_grants = [("*", "JOB_USER"), ("core", "READER"), ("serving", "READER")]
    principals = {read[1] for read in reads} - {None}
    grants_df = make_df(
        spark,
        [(name, *grant) for name in principals for grant in base_grants],
        model.GRANT_SCHEMA,
    )
    rules = AccessRules(grants_df, make_df(spark, CATALOG, model.OBJECT_SCHEMA))

    top, *others = (
        anomalies.score_days(anomalies.aggregate_daily_activity(log_df, rules))
        .orderBy(F.desc("score"))
        .collect()
    )
    assert (top.principal, top.day, top.num_requests) == (
        "reader3",
        date(2024, 3, 25),
        len(CATALOG),
    )
    assert top.score > 6 > max(row.score for row in others)
    assert len(others) == 11 * 20


def test_every_active_day_has_an_anomaly_score(spark, tables):
    scores_df = estimates.access_anomaly_scores(spark, tables.dir)
    daily_sql = "SELECT principal, requested_at::TIMESTAMP::DATE, count(DISTINCT request_id) FROM read_requests"
    assert_same_rows(
        scores_df.filter("score >= 0 AND NOT isnan(score)").select(
            "principal", "day", "num_requests"
        ),
        tables.rows(f"{daily_sql} WHERE principal IS NOT NULL GROUP BY ALL"),
    )


def test_role_mining_recovers_known_roles_and_preserves_permissions(spark):
    analysts = [
        (f"a{n}", p)
        for n in range(60)
        for p in ("run", "core", "serving", f"region{n % 3}")
    ]
    loaders = [(f"l{n}", p) for n in range(20) for p in ("run", "staging")]
    grants = [*analysts, *loaders, ("a0", "payroll"), ("loner", "archive")]
    assignments_df = roles.assign_roles(
        make_df(spark, grants, "principal string, permission string"), least_share=0.1
    )

    assert_same_rows(
        assignments_df.select("principal", F.explode("permissions")), grants
    )
    expected = [
        (("core", "run", "serving"), 60),
        (("run", "staging"), 20),
        *[((f"region{n}",), 20) for n in range(3)],
    ]
    assert_same_rows(
        roles.describe_roles(assignments_df).select("permissions", "num_members"),
        expected,
    )


def test_role_mining_replaces_most_permissions_with_few_roles(spark, tables, tmp_path):
    mined_roles = estimates.role_mining(spark, tables.dir, str(tmp_path)).collect()
    assigned = defaultdict(list)
    for principal, _, permissions in (
        Warehouse.open(spark, str(tmp_path)).report("role_assignments").read().collect()
    ):
        assigned[principal] += permissions
    existing_grants = tables.rows(
        "SELECT principal, role || ' on ' || scope FROM layer_grants "
        "UNION SELECT unnest(grantees), table_name || ' where ' || filter_predicate FROM row_policies"
    )
    pairs = [
        (principal, permission)
        for principal, permissions in assigned.items()
        for permission in permissions
    ]
    assert len(set(pairs)) == len(pairs) and set(pairs) <= set(existing_grants)
    assert len(mined_roles) <= 60
    assert sum(role.num_replaced for role in mined_roles) >= 0.6 * len(pairs)
