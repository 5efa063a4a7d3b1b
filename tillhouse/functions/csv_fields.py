"""Strict RFC 4180 field parsing and type inference using native Spark expressions.

Spark's CSV reader tolerates stray quotes, padded numbers and incomplete dates. Validating
incoming records requires strict, line-by-line parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_COMMA_AND_FIELD = rf',"?((?<="){_QUOTED_CONTENT}|{_UNQUOTED})"?'

# Required format for each type, narrowest type first. Year 0000 is not a valid calendar year.
VALUE_FORMATS = {
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_TYPE_BITS = {type_name: 1 << index for index, type_name in enumerate(VALUE_FORMATS)}


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte-order mark, if present."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Return null if the quoting is malformed.

    Embedded quotes remain doubled; :func:`parse_field` unescapes them.
    """
    extracted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_WELL_FORMED_LINE), extracted_fields
    )


def parse_field(field: Column, type_name: str = "string") -> Column:
    """Parse a field from :func:`split_fields` as the given type. Return null if it is empty or invalid."""
    if type_name == "string":
        return F.when(field != "", F.replace(field, F.lit('""'), F.lit('"')))
    return F.when(
        field.rlike(rf"\A{VALUE_FORMATS[type_name]}\z"), field.try_cast(type_name)
    )


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of the types a non-empty field parses as. Aggregate with ``bit_and`` for a column's mask."""
    parses_as = {
        type_name: parse_field(field, type_name).isNotNull() for type_name in _TYPE_BITS
    }
    return (
        F.when(F.left(field, F.lit(1)) > "9", 0)
        .when(parses_as["bigint"], _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(parses_as["double"], _TYPE_BITS["double"])
        .when(parses_as["date"], _TYPE_BITS["date"])
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in the bitmask, or ``string`` if the mask is 0 or null."""
    candidates = [
        F.when(type_mask.bitwiseAND(bit) != 0, type_name)
        for type_name, bit in _TYPE_BITS.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))
