"""End-to-end CLI tests. All sales and account data is synthetic."""

from decimal import Decimal

from tests.support import assert_same_rows
from tillhouse.cli import get_all_jobs, main
from tillhouse.operators.delivery import SALE_HEADER
from tillhouse.warehouse.catalog import generate_unique_prefix

CSV_RECORDS = """
1,2023-01-31,North,Tools,Drill,2,100.00,0,Inés
2,2023-01-31,North,Tools,"Saw, ""XL"" blade",1,2.01,50,Inés
3,2023-02-01,South,Paint,Primer,3,10.00,10,Omar
"""
ACCOUNTS = "principal,display_name,profile,home_region\nnora,Nora,analyst,North\neli,Eli,engineer,\n"
REPORT_SQL = "SELECT region, count(*) AS n, round(sum(total), 2) AS amount FROM core.fact_sales GROUP BY region"
NORTH = ("North", 2, Decimal("201.01"))
SOUTH = ("South", 1, Decimal("27.00"))


def test_query_enforces_row_level_security_per_principal(spark, tmp_path, capsys):
    (tmp_path / "sales.csv").write_text(SALE_HEADER + CSV_RECORDS, encoding="utf-8")
    (tmp_path / "accounts.csv").write_text(ACCOUNTS)
    common_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--prefix",
        generate_unique_prefix(),
    ]
    assert (
        main(
            [
                "run",
                *common_args,
                "--delivery",
                f"{tmp_path}/sales.csv",
                "--accounts",
                f"{tmp_path}/accounts.csv",
            ]
        )
        == 0
    )

    for principal, expected in {"nora": [NORTH], "eli": [NORTH, SOUTH]}.items():
        assert (
            main(
                [
                    "query",
                    REPORT_SQL,
                    *common_args,
                    "--as",
                    principal,
                    "--output",
                    f"{tmp_path}/{principal}",
                ]
            )
            == 0
        )
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{principal}"), expected)
    assert (
        main(
            [
                "query",
                "SELECT count(*) FROM staging.sales",
                *common_args,
                "--as",
                "nora",
            ]
        )
        == 1
    )
    assert "nora may not read staging.sales" in capsys.readouterr().err

    assert main(["grant", "nora", "READER", "staging", *common_args]) == 0
    assert (
        main(
            [
                "policy",
                "staging.sales",
                *common_args,
                "--create",
                "paint",
                "category = 'Paint'",
                "--to",
                "nora",
            ]
        )
        == 0
    )
    assert (
        main(
            ["query", "SELECT product FROM staging.sales", *common_args, "--as", "nora"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "Primer" in stdout and "Drill" not in stdout


def test_loads_columns_by_position_when_header_names_differ(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "no,day,area,kind,item,units,price,off,clerk" + CSV_RECORDS, encoding="utf-8"
    )
    common_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--prefix",
        generate_unique_prefix(),
        "--output",
        f"{tmp_path}/report",
    ]
    delivery_args = ["--delivery", f"{tmp_path}/sales.csv", "--by-position"]
    assert main(["run", *common_args, *delivery_args, "--stages", "load", "build"]) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), [NORTH, SOUTH])


def test_load_infers_schema_and_requires_write_permission(spark, tmp_path, capsys):
    (tmp_path / "stock.csv").write_text(
        "day,depot,units\n2024-01-01,north,3\n2024-01-02,south,4\n"
    )
    common_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--prefix",
        generate_unique_prefix(),
    ]
    load_args = [
        "load",
        f"{tmp_path}/stock.csv",
        *common_args,
        "--partition-by",
        "day",
        "--cluster-by",
        "depot",
    ]
    assert main([*load_args, "--as", "nora"]) == 1
    assert "nora may not write staging.sales" in capsys.readouterr().err
    assert (
        main([*load_args, "--table", "core.stock", "--output", f"{tmp_path}/report"])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"), [("core.stock", 2, "day", "depot", 2)]
    )


def test_jobs_are_listed_and_run_by_name(spark, sample_tables, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_jobs())
    assert main(["job", "top_sales_groups", "--data", sample_tables.dir]) == 0
    assert "avg_ticket" in capsys.readouterr().out
