"""Quoting and escaping helpers for safely embedding arbitrary text in Spark SQL."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Applied in this order. Spark substitutes ``${name}`` from its configuration even inside quotes.
_ESCAPES = (("\\", "\\\\"), ("'", "''"), ("${", "$\\{"))
_LITERAL_OR_COMMENT = re.compile(
    r"""
      (`[^`]*`)                              # a quoted name, which is kept
    | \b[rR] (?: '[^']*' | "[^"]*" )         # a raw string
    | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*"  # a string
    | --(?:\\\n|[^\r\n])* | /\*.*?\*/        # a comment
    """,
    re.DOTALL | re.VERBOSE,
)


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    for raw, escaped in _ESCAPES:
        text = text.replace(raw, escaped)
    return f"'{text}'"


def quote_name(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_column(column: Column) -> Column:
    """Escape and quote each value of a string column as a SQL string literal."""
    for raw, escaped in _ESCAPES:
        column = F.replace(column, F.lit(raw), F.lit(escaped))
    return F.concat(F.lit("'"), column, F.lit("'"))


def without_variables(sql: str) -> str:
    """Escape ``${name}`` in user-submitted SQL so variable substitution cannot leak configuration values."""
    return sql.replace("${", "$\\{")


def without_literals(sql: str) -> str:
    """Replace string literals and comments with spaces so the remaining SQL tokens can be inspected."""
    return _LITERAL_OR_COMMENT.sub(lambda match: match.group(1) or " ", sql)
