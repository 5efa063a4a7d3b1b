"""Tests for CSV field parsing and file I/O. All file contents, valid and malformed, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import FILES, LINES, SALES
from tests.support import as_tuples, assert_same_rows, make_df
from tillhouse import model
from tillhouse.functions.csv_fields import parse_field, split_fields
from tillhouse.operators import delivery
from tillhouse.sources.csv_files import FILE_BYTES, read_csv, read_lines, write_csv
from tillhouse.sources.inputs import read_input
from tillhouse.warehouse.build import load_csv


def parse_fields(spark, lines: list[str]) -> list:
    values = F.transform(split_fields(F.col("line")), lambda field: parse_field(field))
    return [
        row[0]
        for row in make_df(spark, [(line,) for line in lines], "line string")
        .select(values)
        .collect()
    ]


def test_random_fields_round_trip_with_standard_quoting(spark):
    rng, records, lines = random.Random(3), [], []
    for _ in range(2000):
        record = [
            "".join(rng.choices(',,"" a\\é🌿\t', k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(record)
        records.append([value or None for value in record])
        lines.append(buffer.getvalue())
    assert parse_fields(spark, lines) == records


def test_lines_with_malformed_quoting_parse_to_null(spark):
    assert (
        parse_fields(spark, ['"', 'a"b', '"a"b', ' "a"', '"a" ,b', '"a""', 'a,"b,c'])
        == [None] * 7
    )


def test_long_line_is_parsed_without_truncation(spark):
    text = 'a",' * 200_000
    assert parse_fields(spark, ['x,"' + text.replace('"', '""') + '"']) == [["x", text]]


def test_header_based_validation_ignores_column_order(spark):
    records = [line.split(",") for line in FILES[2]]
    records[0][0] = "sale_id"
    original_df, reversed_df = (
        make_df(
            spark,
            [(1, n, ",".join(fields[::step])) for n, fields in enumerate(records, 1)],
            model.LINE_SCHEMA,
        )
        for step in (1, -1)
    )
    expected = as_tuples(delivery.good_records(delivery.validate_records(original_df)))
    assert len(expected) == 2
    assert_same_rows(
        delivery.good_records(delivery.validate_records_by_header(reversed_df)),
        expected,
    )


def test_reports_files_that_cannot_be_loaded_by_column_name(spark):
    unusable_df = delivery.unusable_files(make_df(spark, LINES, model.LINE_SCHEMA))
    assert_same_rows(unusable_df, [(4,), (7,), (8,), (9,), (10,), (11,)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(1, 2001)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    lines = read_lines(spark, str(tmp_path)).withColumn(
        "file_id", F.substring_index("file_id", "/", -1)
    )
    assert_same_rows(
        lines,
        [(name, n, line) for name in files for n, line in enumerate(files[name], 1)],
    )


def test_sales_round_trip_with_schema_inference(spark, sample_tables, tmp_path):
    sales_df = read_input(spark, sample_tables.dir, "staged_sales")
    write_csv(sales_df, str(tmp_path / "export"))
    loaded_df = read_csv(spark, str(tmp_path / "export"))
    assert loaded_df.dtypes == sales_df.dtypes
    assert_same_rows(loaded_df, sales_df.replace("", None))


@pytest.mark.parametrize(
    "text", ["n,day\ntwo,2024-01-01", "n,day\n1,2024-02-30", "day,n\n1,2024-01-01"]
)
def test_read_fails_on_invalid_value_or_header(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv(
            spark, str(tmp_path), make_df(spark, [], "n bigint, day date").schema
        ).collect()


def test_multiline_fields_round_trip(spark, tmp_path):
    notes_df = make_df(
        spark,
        [(1, "two\nlines"), (2, 'a "b",\r\nc'), (3, "plain")],
        "n bigint, note string",
    )
    write_csv(notes_df, str(tmp_path / "export"))
    for schema in (notes_df.schema, None):
        assert_same_rows(
            read_csv(spark, str(tmp_path / "export"), schema, multi_line=True), notes_df
        )


@pytest.mark.parametrize("length", [1, 40])
def test_large_multiline_export_is_read_in_multiple_partitions(
    spark, tmp_path, configure, length
):
    configure(FILE_BYTES, 20_000)
    notes_df = spark.range(0, 2000, numPartitions=1).withColumn(
        "note", F.lit("two\nlines" * length)
    )
    write_csv(notes_df, str(tmp_path / "export"))
    assert max(file.stat().st_size for file in tmp_path.glob("export/*.csv")) <= 20_000
    loaded_df = read_csv(spark, str(tmp_path / "export"), multi_line=True)
    assert loaded_df.dtypes == notes_df.dtypes and loaded_df.rdd.getNumPartitions() > 1
    assert_same_rows(loaded_df, notes_df)


def test_loads_all_rows_from_multi_file_export_into_staging(
    spark, warehouse, tmp_path, configure
):
    configure(FILE_BYTES, 20_000)
    sales = [(sale_id, *SALES[0][1:8], "two\nlines") for sale_id in range(2000)]
    write_csv(
        make_df(spark, sales, model.SALE_SCHEMA).coalesce(1), str(tmp_path / "export")
    )
    assert max(file.stat().st_size for file in tmp_path.glob("export/*.csv")) <= 20_000
    load_csv(warehouse, str(tmp_path / "export"), multi_line=True)
    assert_same_rows(warehouse.table(model.STAGED_SALES), sales)
