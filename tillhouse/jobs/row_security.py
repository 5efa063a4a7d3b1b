"""Jobs that read data with grants and row-level security enforced, for one principal or for all."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs._shared import (
    build_fact_df,
    judged_changes,
    open_governed_warehouse,
)
from tillhouse.model import (
    ALLOWED,
    FACT_SALES,
    FACT_SCHEMA,
    POLICY_KEY,
    SALE_SCHEMA,
    SALES_SUMMARY,
    STAGED_SALES,
)
from tillhouse.operators import policies, reports, row_security
from tillhouse.operators.fact import price_sales
from tillhouse.plans.groups import get_latest_changes
from tillhouse.plans.scratch import checkpoint, create_scratch_folder
from tillhouse.sources.inputs import empty_frame, read_input, read_inputs
from tillhouse.warehouse import access
from tillhouse.warehouse.build import SUMMARY_SQL
from tillhouse.warehouse.extracts import ExtractStore
from tillhouse.warehouse.reader import (
    AccessDenied,
    Reader,
    try_read,
    read_as_each_principal,
)
from tillhouse.warehouse.statements import Query
from tillhouse.warehouse.submissions import run_submitted_queries

log = logging.getLogger(__name__)

CATEGORY_OVERVIEW = """
    WITH returns AS (
        SELECT region, category, count(*) AS num_returns
        FROM core.fact_sales
        WHERE quantity < 0
        GROUP BY region, category
    )
    SELECT s.region, s.category, count(s.seller) AS num_sellers, sum(s.num_sales) AS num_sales,
           CAST(sum(s.total_sold) AS DECIMAL(28, 2)) AS total_sold, coalesce(max(r.num_returns), 0) AS num_returns
    FROM serving.sales_summary AS s
    LEFT JOIN returns AS r ON s.region <=> r.region AND s.category <=> r.category
    GROUP BY s.region, s.category
"""


def _make_reader_factory(
    spark: SparkSession, data_dir: str, *, foreign_sql: bool = False
) -> Callable[[str], Reader]:
    """Return a factory for readers that query the input tables directly, so nothing has to be written first.

    For untrusted SQL (``foreign_sql=True``), the readers run in ``sealed`` mode and use the catalog.
    """
    staged_df, grants_df, policies_df = read_inputs(
        spark, data_dir, "staged_sales", "layer_grants", "row_policies"
    )
    return partial(
        Reader,
        tables={STAGED_SALES: staged_df, FACT_SALES: price_sales(staged_df)},
        views={SALES_SUMMARY: SUMMARY_SQL},
        grants=grants_df,
        policies=policies_df,
        catalog=read_input(spark, data_dir, "catalog_objects") if foreign_sql else None,
        sealed=foreign_sql,
    )


def _make_readers(
    spark: SparkSession,
    data_dir: str,
    principals: Sequence[str],
    *,
    foreign_sql: bool = False
) -> list[Reader]:
    return list(
        map(
            _make_reader_factory(spark, data_dir, foreign_sql=foreign_sql),
            dict.fromkeys(principals),
        )
    )


def _empty_objects(spark: SparkSession) -> dict[str, DataFrame]:
    """Return an empty DataFrame per warehouse object, to provide the schema for denied reads."""
    fact_df = empty_frame(spark, FACT_SCHEMA)
    return {
        STAGED_SALES: empty_frame(spark, SALE_SCHEMA),
        FACT_SALES: fact_df,
        SALES_SUMMARY: reports.sales_summary(fact_df),
    }


def rls_region_read(
    spark: SparkSession, data_dir: str, principal: str = "analyst"
) -> DataFrame:
    """Run the regional report as a principal restricted to one region, returning no rows if access is denied."""
    (reader,) = _make_readers(spark, data_dir, [principal])
    try:
        return reports.build_regional_report(reader.table(FACT_SALES))
    except AccessDenied as exc:
        log.info("%s", exc)
        return reports.build_regional_report(empty_frame(spark, FACT_SCHEMA))


def rls_admin_read(
    spark: SparkSession, data_dir: str, principal: str = "engineer"
) -> DataFrame:
    """Run the regional report as a principal whose policy allows all rows."""
    return rls_region_read(spark, data_dir, principal)


def rls_default_deny(
    spark: SparkSession,
    data_dir: str,
    principals: Sequence[str] = ("intern", "dormant"),
) -> DataFrame:
    """Count fact rows as each principal. Those with grants but no policy see no rows; those without grants are denied."""
    template_df = reports.row_count(empty_frame(spark, FACT_SCHEMA))
    return read_as_each_principal(
        _make_readers(spark, data_dir, principals),
        lambda r: reports.row_count(r.table(FACT_SALES)),
        template_df,
    )


def rls_serving_view(
    spark: SparkSession,
    data_dir: str,
    principals: Sequence[str] = ("analyst", "manager"),
) -> DataFrame:
    """Read the summary view as each principal, applying the fact table's policies before aggregation."""
    template_df = _empty_objects(spark)[SALES_SUMMARY]
    results_df = read_as_each_principal(
        _make_readers(spark, data_dir, principals),
        lambda reader: reader.table(SALES_SUMMARY),
        template_df,
    )
    return results_df.filter(F.col("outcome") == ALLOWED).drop("outcome")


def governed_adhoc_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = CATEGORY_OVERVIEW,
    principals: Sequence[str] = (
        "analyst",
        "manager",
        "dashboard",
        "engineer",
        "dormant",
    ),
) -> DataFrame:
    """Run an ad hoc SQL query as each principal, enforcing grants and row policies on every referenced object.

    Each result is materialized separately, so a failure on one principal's rows is an ``error`` for that principal only.
    """
    outcome, template_df = try_read(
        lambda: Query(spark, sql).shape_on(_empty_objects(spark))
    )
    readers = _make_readers(spark, data_dir, principals, foreign_sql=True)
    return read_as_each_principal(
        readers,
        lambda reader: checkpoint(reader.sql(sql)),
        template_df if outcome == ALLOWED else None,
    )


def governed_query_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Run each query as the principal that submitted it, store the results, and return the outcomes."""
    queries_df, grants_df = read_inputs(
        spark, data_dir, "submitted_queries", "layer_grants"
    )
    reader_factory = _make_reader_factory(spark, data_dir, foreign_sql=True)
    return run_submitted_queries(
        queries_df,
        grants_df,
        reader_factory,
        location or create_scratch_folder(spark, "results"),
    )


def governed_extract(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    principals: Sequence[str] = ("analyst", "manager", "intern", "dormant"),
) -> DataFrame:
    """Export each authorized principal's visible fact rows to a separate folder, and read all extracts back."""
    extracts = ExtractStore(
        spark, location or create_scratch_folder(spark, "extracts"), FACT_SCHEMA
    )
    extracts.release(_make_readers(spark, data_dir, principals), FACT_SALES)
    log.info("refused an extract: %s", extracts.refused())
    return extracts.read()


def rls_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the regional report across all principals that can read the fact table."""
    grants_df, policies_df = read_inputs(
        spark, data_dir, "layer_grants", "row_policies"
    )
    return row_security.compare_principals(
        build_fact_df(spark, data_dir), grants_df, policies_df
    )


def row_security_rollout(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Grant analysts access to their home region and engineers to all rows, then run the regional report as each."""
    warehouse = open_governed_warehouse(spark, data_dir, location)
    accounts_df = read_input(spark, data_dir, "service_accounts")
    access.roll_out_row_security(warehouse, accounts_df)
    grants_df = warehouse.grants().join(
        access.get_managed_accounts(accounts_df), "principal", "left_semi"
    )
    return row_security.compare_principals(
        build_fact_df(spark, data_dir), grants_df, warehouse.policies()
    )


def governed_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales and revenue that each logged read of the fact table could have exposed."""
    reads_df, grants_df, policies_df = read_inputs(
        spark, data_dir, "read_requests", "layer_grants", "row_policies"
    )
    return row_security.replay_reads(
        reads_df, build_fact_df(spark, data_dir), grants_df, policies_df
    )


def policy_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fact rows each reader would gain or lose access to if the pending policy changes were applied."""
    grants_df, current_policies_df = read_inputs(
        spark, data_dir, "layer_grants", "row_policies"
    )
    pending_changes_df = get_latest_changes(
        policies.get_accepted_changes(judged_changes(spark, data_dir)), POLICY_KEY
    )
    updated_policies_df = policies.upsert_policies(
        current_policies_df, pending_changes_df
    )
    return row_security.compute_change_impact(
        build_fact_df(spark, data_dir),
        grants_df,
        current_policies_df,
        updated_policies_df,
    )


def policy_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how policy predicates overlap on the actual fact rows, to identify redundant predicates."""
    return row_security.find_predicate_overlaps(
        build_fact_df(spark, data_dir), read_input(spark, data_dir, "row_policies")
    )


def row_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readers that can see each sale, to identify inaccessible or overexposed rows."""
    grants_df, policies_df = read_inputs(
        spark, data_dir, "layer_grants", "row_policies"
    )
    return row_security.compute_row_exposure(
        build_fact_df(spark, data_dir), grants_df, policies_df
    )


def redundant_policy_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policies whose rows are already covered by the principal's other policies."""
    return row_security.find_redundant_policies(
        build_fact_df(spark, data_dir), read_input(spark, data_dir, "row_policies")
    )


def excess_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find excess analyst and engineer grants, and policies that expose sales outside an analyst's region."""
    accounts_df, grants_df, policies_df = read_inputs(
        spark, data_dir, "service_accounts", "layer_grants", "row_policies"
    )
    return access.find_excess_access(
        accounts_df, build_fact_df(spark, data_dir), grants_df, policies_df
    )
