"""Jobs for validating and ingesting CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import delivery
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.warehouse.catalog import Warehouse


def csv_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return valid, typed records from files with the standard header; write the rest to the ``quarantine`` report."""
    valid_df, invalid_df = delivery.split_by_validity(
        delivery.validate_records(read_input(spark, data_dir, "csv_lines"))
    )
    Warehouse.open(spark, location).report("quarantine").replace(invalid_df)
    return valid_df


def csv_load_by_header(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return valid, typed records with columns matched by name; report unusable files and invalid records."""
    lines_df = read_input(spark, data_dir, "csv_lines")
    warehouse = Warehouse.open(spark, location)
    valid_df, invalid_df = delivery.split_by_validity(
        delivery.validate_records_by_header(lines_df)
    )
    warehouse.report("unusable_files").replace(delivery.unusable_files(lines_df))
    warehouse.report("quarantine").replace(invalid_df)
    return valid_df


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and records, and report whether it can be loaded."""
    parsed_df = delivery.parse_lines(read_input(spark, data_dir, "csv_lines"))
    return delivery.validate_files(parsed_df).drop("first_bad_line")


def csv_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine invalid records with their file, line number and rejection reason so the sender can fix them."""
    quarantine = Warehouse.open(spark, location).report("quarantine")
    quarantine.replace(
        delivery.bad_records(
            delivery.validate_records(read_input(spark, data_dir, "csv_lines"))
        )
    )
    return quarantine.read()


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file from all of its values."""
    return delivery.infer_schemas(read_input(spark, data_dir, "csv_lines"))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a reload by counting the staging rows per day that the delivery would keep, drop and add."""
    staged_df, lines_df = read_inputs(spark, data_dir, "staged_sales", "csv_lines")
    return delivery.compare_with_staging(
        staged_df, delivery.good_records(delivery.validate_records(lines_df))
    )
