"""Validate CSV deliveries and cast their fields to typed columns.

A delivery is a DataFrame of ``file_id``, ``line_no`` and ``line_text``. Lines are processed in their input
partition and only one small row per file is exchanged, so a huge file costs no more than many small ones.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    parse_field,
    compatible_type_mask,
    narrowest_type,
    split_fields,
    strip_byte_order_mark,
)
from tillhouse.model import SALE_COLUMNS, SALE_SCHEMA
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scans import with_columns_once, small_tasks
from tillhouse.plans.scratch import checkpoint

SALE_HEADER = ",".join(SALE_COLUMNS)
_TYPES = {column.name: column.dataType.simpleString() for column in SALE_SCHEMA}
_LINE_COLUMNS = ("file_id", "line_no", "line_text")


def is_record() -> Column:
    """Return a predicate matching non-empty lines after the header."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _is_sale_header() -> Column:
    return (F.col("line_no") == 1) & (
        strip_byte_order_mark(F.col("line_text")) == SALE_HEADER
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each ``file_id`` with its header ``names``, which is null if line 1 is empty or incorrectly quoted."""
    header = strip_byte_order_mark(F.col("line_text"))
    names = F.when(
        header != "", F.transform(split_fields(header), lambda name: parse_field(name))
    )
    return lines.filter(F.col("line_no") == 1).select("file_id", names.alias("names"))


def _cast_and_validate(
    lines: DataFrame,
    num_fields: Column | None = None,
    positions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the typed sale columns and a rejection ``reason``, which is null for valid records.

    ``num_fields`` is the expected field count and ``positions`` maps each column to its zero-based
    index. Both default to the standard column layout.
    """
    num_fields = F.lit(len(SALE_COLUMNS)) if num_fields is None else num_fields
    positions = positions or {
        name: F.lit(position) for position, name in enumerate(SALE_COLUMNS)
    }
    raw = {name: F.get("_fields", positions[name]) for name in SALE_COLUMNS}
    values = {
        name: parse_field(raw[name], type_name) for name, type_name in _TYPES.items()
    }
    non_string_columns = [name for name in SALE_COLUMNS if _TYPES[name] != "string"]

    reason = F.when(
        F.col("_fields").isNull() | (F.size("_fields") != num_fields), "shape"
    )
    for name in non_string_columns:
        reason = reason.when(F.col(name).isNull() & (raw[name] != ""), name)

    tokenized = with_columns_once(lines, {"_fields": split_fields(F.col("line_text"))})
    parsed = with_columns_once(
        tokenized, {name: values.pop(name) for name in non_string_columns}
    )
    return parsed.withColumns({**values, "reason": reason})


def validate_records(lines: DataFrame) -> DataFrame:
    """Return every record with its source location, typed values and rejection ``reason``, if any.

    The reason is ``header`` if the file does not start with the standard header, ``shape`` if the line
    does not have nine correctly quoted fields, or else the name of the first column that fails to cast.
    """
    valid_headers = lines.filter(_is_sale_header()).select(
        "file_id", F.lit(True).alias("_headed")
    )
    records = _cast_and_validate(
        lookup_join(lines.filter(is_record()), valid_headers, ["file_id"])
    )
    reason = F.when(F.col("_headed"), F.col("reason")).otherwise("header")
    return records.select(*_LINE_COLUMNS, *SALE_COLUMNS, reason.alias("reason"))


def find_column_positions(lines: DataFrame) -> DataFrame:
    """Return the sale column positions for each file whose header has ``sale_id`` and no duplicate sale column."""
    sale_columns = F.filter("names", lambda name: name.isin(*SALE_COLUMNS))
    is_usable = F.array_contains(sale_columns, "sale_id") & (
        F.size(sale_columns) == F.size(F.array_distinct(sale_columns))
    )
    positions = [
        (F.array_position("names", name) - 1).cast("int").alias(name)
        for name in SALE_COLUMNS
    ]
    return (
        parse_headers(lines)
        .filter(is_usable)
        .select(
            "file_id",
            F.size("names").alias("width"),
            F.struct(*positions).alias("places"),
        )
    )


def validate_records_by_header(lines: DataFrame) -> DataFrame:
    """Like :func:`validate_records`, but match columns by name: missing ones are null and extra ones are ignored."""
    with_positions = lookup_join(
        lines.filter(is_record()), find_column_positions(lines), ["file_id"]
    )
    records = _cast_and_validate(
        with_positions,
        F.col("width"),
        {name: F.col("places")[name] for name in SALE_COLUMNS},
    )
    reason = F.when(F.col("width").isNotNull(), F.col("reason")).otherwise("header")
    return records.select(*_LINE_COLUMNS, *SALE_COLUMNS, reason.alias("reason"))


def unusable_files(lines: DataFrame) -> DataFrame:
    """Return the files whose header does not allow loading by column name."""
    return (
        lines.select("file_id")
        .distinct()
        .join(find_column_positions(lines), "file_id", "left_anti")
    )


def good_records(validated: DataFrame) -> DataFrame:
    """Return ``file_id`` and the sale columns of the records that passed validation."""
    return validated.filter(F.col("reason").isNull()).select("file_id", *SALE_COLUMNS)


def bad_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their source location, raw text and rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).select(
        *_LINE_COLUMNS, "reason"
    )


def split_by_validity(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return :func:`good_records` and :func:`bad_records` from one parse, keeping raw text only for invalid lines."""
    checkpointed = checkpoint(
        validated.withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
    )
    return good_records(checkpointed), bad_records(checkpointed)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each line's source location, typed values in the standard column order, and classification flags."""
    flags = {
        "is_header": _is_sale_header(),
        "is_record": is_record(),
        "is_bad": F.col("reason").isNotNull(),
    }
    return (
        _cast_and_validate(lines)
        .withColumns(flags)
        .select("file_id", "line_no", *SALE_COLUMNS, *flags)
    )


def validate_files(parsed: DataFrame) -> DataFrame:
    """Validate each file from :func:`parse_lines`, accepting those with the standard header and no invalid records.

    ``first_bad_line`` points the sender to the first error.
    """
    is_invalid = F.col("is_record") & F.col("is_bad")
    file_stats = parsed.groupBy("file_id").agg(
        F.bool_or("is_header").alias("header_ok"),
        F.count_if("is_record").alias("num_records"),
        F.count_if(is_invalid).alias("bad_records"),
        F.min(F.when(is_invalid, F.col("line_no"))).alias("first_bad_line"),
    )
    return file_stats.select(
        "file_id",
        "header_ok",
        "num_records",
        F.when(F.col("header_ok"), F.col("bad_records")).alias("bad_records"),
        (F.col("header_ok") & (F.col("bad_records") == 0)).alias("accepted"),
        F.when(F.col("header_ok"), F.col("first_bad_line"))
        .otherwise(1)
        .alias("first_bad_line"),
    )


def get_accepted_sales(parsed: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the sales from the files that :func:`validate_files` accepted."""
    accepted_files = validation_results.filter("accepted").select("file_id")
    return lookup_join(
        parsed.filter("is_record"), accepted_files, ["file_id"], "left_semi"
    ).select(*SALE_COLUMNS)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, using the narrowest type compatible with every value in a column.

    Values are reduced to a bitmask of compatible types before the shuffle. Lines are grouped by
    field count, and only the group matching the header's field count is used.
    """
    type_masks = (
        with_columns_once(
            lines.filter(is_record()), {"fields": split_fields(F.col("line_text"))}
        )
        .select("file_id", F.size("fields").alias("width"), "fields")
        .select("file_id", "width", F.posexplode("fields").alias("place", "field"))
        .filter(F.col("field") != "")
        .groupBy("file_id", "width", "place")
        .agg(F.bit_and(compatible_type_mask(F.col("field"))).alias("fitting"))
    )
    header_columns = parse_headers(lines).select(
        "file_id",
        F.size("names").alias("width"),
        F.posexplode("names").alias("place", "column_name"),
    )
    return header_columns.join(
        type_masks, ["file_id", "width", "place"], "left"
    ).select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        narrowest_type(F.col("fitting")).alias("data_type"),
    )


def compare_with_staging(staged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the rows per day that overwriting ``staged`` with ``incoming`` would keep, drop and add.

    Rows are compared on all sale columns, as multisets. Staged rows for dates missing from the delivery are all
    dropped, so they are only counted and never shuffled. Nearly every other row forms its own group, which
    its scan task holds in memory, so the counts are computed eagerly in small tasks.
    """
    incoming = checkpoint(incoming.select(*SALE_COLUMNS))
    incoming_dates = incoming.select(
        "sale_date", F.lit(True).alias("compared")
    ).distinct()
    masked_columns = [
        F.when(F.col("compared"), F.col(name)).alias(name)
        for name in SALE_COLUMNS
        if name != "sale_date"
    ]
    existing = lookup_join(
        staged, incoming_dates, ["sale_date"], null_safe=True
    ).select("sale_date", *masked_columns)
    row_counts = (
        existing.withColumn("is_new", F.lit(False))
        .unionByName(incoming.withColumn("is_new", F.lit(True)))
        .groupBy(*SALE_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    num_unchanged = F.least("old", "new")
    daily_counts = row_counts.groupBy("sale_date").agg(
        F.sum(num_unchanged).alias("rows_kept"),
        F.sum(F.col("old") - num_unchanged).alias("rows_dropped"),
        F.sum(F.col("new") - num_unchanged).alias("rows_added"),
    )
    with small_tasks(staged.sparkSession):
        return checkpoint(daily_counts)
