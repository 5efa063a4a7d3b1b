"""Command-line interface to run the project, manage access, query as a principal, or run a single job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import (
    access,
    deliveries,
    estimates,
    policies,
    reports,
    row_security,
    streams,
)
from tillhouse.jobs import warehouse as warehouse_jobs
from tillhouse.model import (
    ACCOUNT_SCHEMA,
    JOB_USER,
    PROJECT_SCOPE,
    READER,
    STAGED_SALES,
    WRITER,
)
from tillhouse.operators.policies import list_policies
from tillhouse.session import build_session
from tillhouse.sources.csv_files import read_csv, read_lines
from tillhouse.warehouse import build
from tillhouse.warehouse.access import InvalidRule, create_policy, grant
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.project import STAGES, MissingInput, run_project
from tillhouse.warehouse.reader import AccessDenied
from tillhouse.warehouse.statements import UnsupportedQuery
from tillhouse.warehouse.writer import Writer

JOB_MODULES = (
    warehouse_jobs,
    deliveries,
    reports,
    access,
    policies,
    row_security,
    streams,
    estimates,
)
_USER_ERRORS = (
    AccessDenied,
    UnsupportedQuery,
    InvalidRule,
    MissingInput,
    build.LoadRejected,
    FileNotFoundError,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    warehouse = Warehouse.open(spark, options.warehouse, options.prefix)
    lines_df = None
    accounts_df = None
    stages = list(options.stages)
    if options.accounts:
        is_csv = options.accounts.endswith(".csv")
        accounts_df = (
            read_csv(spark, options.accounts, ACCOUNT_SCHEMA)
            if is_csv
            else spark.read.parquet(options.accounts)
        )
    if options.delivery and "load" in stages:
        if options.by_position:
            build.load_csv(warehouse, options.delivery, multi_line=options.multi_line)
            stages.remove("load")
        else:
            lines_df = read_lines(spark, options.delivery)
    run_project(warehouse, lines_df, accounts_df, stages, strict=options.strict)
    report_name = (
        "access_probes"
        if "verify" in stages
        else "sales_by_region" if "build" in stages else None
    )
    return warehouse.report(report_name).read() if report_name else None


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse.open(spark, options.warehouse, options.prefix)
    load_args = (
        read_lines(spark, options.delivery),
        options.partition_by,
        options.cluster_by,
        options.table,
    )
    if options.principal is None:
        build.load_detected(warehouse, *load_args)
    else:
        Writer(warehouse, options.principal).load_detected(*load_args)
    return warehouse.report("load").read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse.open(spark, options.warehouse, options.prefix)
    if options.principal is None:
        return warehouse.sql(options.sql)
    return warehouse.reader(options.principal, sealed=options.sealed).sql(options.sql)


def _grant(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse.open(spark, options.warehouse, options.prefix)
    print(grant(warehouse, options.principal, options.scope, options.role))


def _policy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse.open(spark, options.warehouse, options.prefix)
    if options.create:
        policy_id, predicate = options.create
        create_policy(warehouse, options.table, policy_id, options.grantees, predicate)
    return list_policies(warehouse.policies(), options.table)


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_all_jobs()[options.name]
    accepts_location = "location" in inspect.signature(job).parameters
    return (
        job(spark, options.data, location=options.warehouse)
        if accepts_location
        else job(spark, options.data)
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of as submitted",
    )
    common_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print if there is no --output",
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    warehouse_parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the warehouse is stored",
    )
    warehouse_parser.add_argument(
        "--prefix", default="", help="prefix of the layers' database names"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    run_cmd = commands.add_parser(
        "run",
        parents=[warehouse_parser],
        help="load, build, grant, secure and verify a warehouse",
    )
    run_cmd.add_argument(
        "--delivery", metavar="PATH", help="a CSV file of sales, or a folder of them"
    )
    run_cmd.add_argument(
        "--accounts", metavar="PATH", help="the accounts, as a .csv file or as Parquet"
    )
    run_cmd.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    run_cmd.add_argument(
        "--strict", action="store_true", help="fail the load if any file is rejected"
    )
    run_cmd.add_argument(
        "--by-position",
        action="store_true",
        help="take the nine columns in order, whatever their names",
    )
    run_cmd.add_argument(
        "--multi-line",
        action="store_true",
        help="with --by-position: values may hold line breaks",
    )
    run_cmd.set_defaults(action=_run)

    load_cmd = commands.add_parser(
        "load",
        parents=[warehouse_parser],
        help="load CSV files with any columns, detecting their types",
    )
    load_cmd.add_argument(
        "delivery", metavar="PATH", help="a CSV file, or a folder of them"
    )
    load_cmd.add_argument(
        "--table", default=STAGED_SALES, help="the table to replace, as layer.name"
    )
    load_cmd.add_argument(
        "--partition-by",
        required=True,
        metavar="COLUMN",
        help="the date column to partition by",
    )
    load_cmd.add_argument(
        "--cluster-by",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="the columns to sort files by",
    )
    load_cmd.add_argument(
        "--as", dest="principal", help="load only if this principal's grants allow it"
    )
    load_cmd.set_defaults(action=_load)

    query_cmd = commands.add_parser(
        "query",
        parents=[warehouse_parser],
        help="run a SQL query as the owner or as a principal",
    )
    query_cmd.add_argument("sql")
    query_cmd.add_argument(
        "--as", dest="principal", help="apply this principal's grants and row policies"
    )
    query_cmd.add_argument(
        "--sealed",
        action="store_true",
        help="never let the query's filters meet a hidden row",
    )
    query_cmd.set_defaults(action=_query)

    grant_cmd = commands.add_parser(
        "grant", parents=[warehouse_parser], help="give a principal a role"
    )
    grant_cmd.add_argument("principal")
    grant_cmd.add_argument("role", choices=(JOB_USER, READER, WRITER))
    grant_cmd.add_argument(
        "scope",
        nargs="?",
        default=PROJECT_SCOPE,
        help="the layer, for READER and WRITER",
    )
    grant_cmd.set_defaults(action=_grant)

    policy_cmd = commands.add_parser(
        "policy",
        parents=[warehouse_parser],
        help="list a table's row policies, or create one first",
    )
    policy_cmd.add_argument("table")
    policy_cmd.add_argument(
        "--create",
        nargs=2,
        metavar=("NAME", "PREDICATE"),
        help="create or replace this policy",
    )
    policy_cmd.add_argument(
        "--to",
        dest="grantees",
        nargs="+",
        default=[],
        metavar="PRINCIPAL",
        help="its grantees",
    )
    policy_cmd.set_defaults(action=_policy)

    job_cmd = commands.add_parser(
        "job", parents=[common_parser], help="run one job on a folder of input tables"
    )
    job_cmd.add_argument("name", choices=get_all_jobs(), metavar="NAME")
    job_cmd.add_argument(
        "--data", required=True, metavar="FOLDER", help="the folder of input tables"
    )
    job_cmd.add_argument(
        "--warehouse", metavar="FOLDER", help="keep what the job stores here"
    )
    job_cmd.set_defaults(action=_job)

    commands.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_all_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = options.action(build_session(options.local), options)
    except _USER_ERRORS as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.show, truncate=False)
    return 0
