"""Read CSV deliveries whose schema is not known in advance."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.csv_fields import (
    parse_field,
    compatible_type_mask,
    narrowest_type,
    split_fields,
)
from tillhouse.operators.delivery import parse_headers, is_record
from tillhouse.plans.joins import lookup_join
from tillhouse.plans.scratch import checkpoint

MAX_COLUMNS = 10_000
# Column metadata key for the original name in the source header.
DELIVERED_AS = "delivered_as"


class UntypedDelivery:
    """A CSV delivery whose schema is inferred across files, matching columns by exact name.

    A file is accepted if its header names are non-empty, unique and include ``date_column`` and all
    ``required`` columns, every record is correctly quoted and matches the header's field count, and every
    non-empty ``date_column`` value is a valid date. Each line is split only once.
    """

    def __init__(
        self, lines: DataFrame, date_column: str, required: Sequence[str] = ()
    ):
        names = F.col("names")
        required_names = F.lit([date_column, *required])
        is_usable = (
            F.size(F.array_distinct(F.array_compact(names))) == F.size(names)
        ) & (F.size(F.array_except(required_names, names)) == 0)
        self._headers = checkpoint(parse_headers(lines).filter(is_usable))
        fields = F.when(is_record(), split_fields(F.col("line_text"))).alias("fields")
        self._lines = checkpoint(
            lines.select("file_id", "line_no", is_record().alias("is_record"), fields)
        )
        self.verdicts = checkpoint(self._judge_files(date_column))

    def _judge_files(self, date_column: str) -> DataFrame:
        date_position = (F.array_position("names", date_column) - 1).cast("int")
        layouts = self._headers.select(
            "file_id", F.size("names").alias("width"), date_position.alias("date_place")
        )
        raw_date = F.get("fields", F.col("date_place"))
        is_valid = (F.array_size("fields") == F.col("width")) & (
            (raw_date == "") | parse_field(raw_date, "date").isNotNull()
        )
        is_invalid = F.col("is_record") & ~F.coalesce(is_valid, F.lit(False))
        first_bad_line = F.min(
            F.when(F.col("width").isNull(), 1).when(is_invalid, F.col("line_no"))
        )
        return (
            lookup_join(self._lines, layouts, ["file_id"])
            .groupBy("file_id")
            .agg(
                F.count_if("is_record").alias("num_records"),
                first_bad_line.isNull().alias("accepted"),
                first_bad_line.alias("first_bad_line"),
            )
        )

    def rows(self) -> DataFrame:
        """Return the accepted files' records with their merged schema, which is empty if no file was accepted.

        Spark cannot store column names that differ only in case, and reserves those with a leading underscore.
        Such columns are renamed, and every column's metadata records its original name.
        """
        headers = checkpoint(
            self._headers.join(self.verdicts.filter("accepted"), "file_id", "left_semi")
        )
        records = self._lines.filter("is_record")
        types = self._column_types(
            lookup_join(records, headers.select("file_id"), ["file_id"], "left_semi"),
            headers,
        )
        positions = F.transform(
            F.lit(list(types)).cast("array<string>"),
            lambda name: F.array_position("names", name) - 1,
        )
        with_positions = lookup_join(
            records,
            headers.select("file_id", positions.alias("places")),
            ["file_id"],
            "inner",
        )

        def parse_column(index: int, name: str, sanitized_name: str) -> Column:
            field = F.get("fields", F.get("places", index).cast("int"))
            return parse_field(field, types[name]).alias(
                sanitized_name, metadata={DELIVERED_AS: name}
            )

        return with_positions.select(
            *map(parse_column, count(), types, _sanitize_column_names(list(types)))
        )

    @staticmethod
    def _column_types(records: DataFrame, headers: DataFrame) -> dict[str, str]:
        type_masks = (
            records.select("file_id", F.posexplode("fields").alias("place", "field"))
            .filter(F.col("field") != "")
            .groupBy("file_id", "place")
            .agg(F.bit_and(compatible_type_mask(F.col("field"))).alias("fitting"))
        )
        inferred_columns = (
            headers.select("file_id", F.posexplode("names").alias("place", "name"))
            .join(type_masks, ["file_id", "place"], "left")
            .groupBy("name")
            .agg(
                narrowest_type(F.bit_and("fitting")).alias("type"),
                F.avg("place").alias("place"),
            )
            .orderBy("place", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(inferred_columns) > MAX_COLUMNS:
            raise ValueError(f"the delivery has more than {MAX_COLUMNS} columns")
        return {column["name"]: column["type"] for column in inferred_columns}


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Prefix names that start with an underscore and resolve case-insensitive collisions, favoring lowercase names."""
    used_names, sanitized = set(), {}
    for name in sorted(
        names, key=lambda name: (name.startswith("_"), name != name.lower())
    ):
        sanitized[name] = f"column{name}" if name.startswith("_") else name
        while sanitized[name].lower() in used_names:
            sanitized[name] += "_"
        used_names.add(sanitized[name].lower())
    return [sanitized[name] for name in names]
