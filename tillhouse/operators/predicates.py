"""Validate row-policy predicates and evaluate many of them in a single scan.

A predicate is a SQL expression that must be embedded in a Spark plan, so each distinct predicate is
collected once, regardless of how many policies, principals or rows it applies to. A predicate matches a
row only if it evaluates to true. Nulls and errors, such as a bad cast or a division by zero, do not match.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, StructType

from tillhouse.functions.sql_text import without_literals, without_variables
from tillhouse.model import FACT_SCHEMA
from tillhouse.plans.scans import with_columns_once
from tillhouse.sources.inputs import literal_frame

# Spark cannot plan more SQL than this, so jobs that exceed the limit fail fast.
MAX_PREDICATE_CHARS = 2**26

# The marks column is a bitset of predicate ids, stored in the low bits of an array of words.
_IDS_PER_WORD = 16
_WORDS_PER_STEP = 32
_VALIDATION_BATCH_SIZE = 512

# Spark treats these as deterministic because they are constant within a query, but they vary between queries.
_CLOCK_OR_SESSION = re.compile(
    r"\b(?:current_(?:date|time|timestamp|timezone|user|catalog|database|schema)|session_user|user|localtimestamp)\b"
    r"|\b(?:now|curdate|version|unix_timestamp)`?\s*\(\s*\)",
    re.IGNORECASE,
)
# Functions that deliberately raise errors or run arbitrary code.
_UNSAFE_CALL = re.compile(
    r"\b(?:raise_error|assert_true|reflect|try_reflect|java_method)`?\s*\(",
    re.IGNORECASE,
)
# String literals that Spark resolves relative to the current time when it expects a date or a timestamp.
_RELATIVE_DATE_LITERAL = re.compile(
    r"""(['"])\s*(?:now|today|tomorrow|yesterday)\b[^'"]*\1""", re.IGNORECASE
)
_DATE_SENTINEL = "no date"
_USED_AS_DATE = re.compile(
    rf"cast\({_DATE_SENTINEL} as (?:date|timestamp)|to_(?:date|timestamp)\w*\({_DATE_SENTINEL}"
)

_STRING_LITERAL = r"'(?:[^'\\]|'')*'"
_LITERAL_PATTERNS = {
    StringType: _STRING_LITERAL,
    NumericType: r"-?\d{1,15}(?:\.\d{1,4})?\b",
    DateType: r"DATE\s*'[-\d]+'",
}


def collect_predicates(policies: DataFrame) -> list[str]:
    """Return the sorted distinct ``filter_predicate`` values. Raise if their total size exceeds ``MAX_PREDICATE_CHARS``."""
    predicates, total_chars = [], 0
    for (text,) in (
        policies.select("filter_predicate").dropna().distinct().toLocalIterator()
    ):
        predicates.append(text)
        total_chars += len(text) + 1
        if total_chars > MAX_PREDICATE_CHARS:
            raise ValueError(
                f"the distinct predicates exceed {MAX_PREDICATE_CHARS} characters"
            )
    return sorted(predicates)


def _parenthesize(text: str) -> str:
    """Wrap a predicate for use as an operand in a larger expression. The newline ends any trailing SQL comment."""
    return f"({without_variables(text)} \n)"


def _build_probe_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build a DataFrame with the given schema whose values are opaque to the optimizer."""
    opaque_struct = F.from_json(F.col("id").cast("string"), schema.toNullable())
    return spark.range(1).select(F.inline(F.array(opaque_struct)))


def _all_valid(probe_df: DataFrame, predicates: Sequence[str]) -> bool:
    """Check that all predicates pass Spark's parsing, analysis and constant folding, without running a job."""
    try:
        projected = probe_df.selectExpr(*map(without_variables, predicates))
        if len(projected.schema) != len(predicates) or any(
            field.dataType != BooleanType() for field in projected.schema
        ):
            return False
        # Spark rejects subqueries inside a lambda, and aggregates, windows and random values inside an aggregate.
        probe_df.selectExpr(
            *[
                f"max(exists(array({_parenthesize(text)}), _ -> {_parenthesize(text)}))"
                for text in predicates
            ]
        ).schema
        # Replace relative dates with a sentinel that is invalid as a date literal and reveals date conversions in the plan.
        sentinel_df = probe_df.selectExpr(
            *[
                _parenthesize(_RELATIVE_DATE_LITERAL.sub(f"'{_DATE_SENTINEL}'", text))
                for text in predicates
            ]
        )
        sentinel_df._jdf.queryExecution().optimizedPlan()
    except (PySparkException, Py4JJavaError):
        return False
    return not _USED_AS_DATE.search(
        sentinel_df._jdf.queryExecution().analyzed().expressions().toString()
    )


def _is_deterministic_and_safe(text: str) -> bool:
    stripped_sql = without_literals(text)
    return not (
        _CLOCK_OR_SESSION.search(stripped_sql) or _UNSAFE_CALL.search(stripped_sql)
    )


@contextmanager
def expecting_sql_errors() -> Iterator[None]:
    """Suppress the stack trace that PySpark logs for each invalid SQL string."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


def filter_valid_predicates(
    spark: SparkSession, predicates: Iterable[str], schema: StructType = FACT_SCHEMA
) -> list[str]:
    """Return the predicates that are a single deterministic boolean expression over one row of ``schema``.

    Predicates that depend on the current time, deliberately raise errors or contain constants invalid for
    their types are rejected. Validation runs in batches. A failed batch is split into groups that differ
    only in their string literals, and a failed group is split into individual predicates.
    """
    probe_df = _build_probe_frame(spark, schema)

    def filter_batch(batch: list[str]) -> list[str]:
        if _all_valid(probe_df, batch):
            return batch
        template_groups = [list(group) for _, group in groupby(batch, without_literals)]
        sub_batches = (
            template_groups
            if len(template_groups) > 1
            else [[text] for text in batch if len(batch) > 1]
        )
        return [text for sub_batch in sub_batches for text in filter_batch(sub_batch)]

    candidates = sorted(
        filter(_is_deterministic_and_safe, predicates), key=without_literals
    )
    with expecting_sql_errors():
        batch_starts = range(0, len(candidates), _VALIDATION_BATCH_SIZE)
        return [
            text
            for start in batch_starts
            for text in filter_batch(candidates[start : start + _VALIDATION_BATCH_SIZE])
        ]


class _PredicateCompiler:
    """Compiles valid predicates over a schema into SQL that never raises."""

    def __init__(self, schema: StructType):
        condition_patterns = ["TRUE|FALSE"]
        equality_patterns = []
        for data_type, literal in _LITERAL_PATTERNS.items():
            column_pattern = "|".join(
                re.escape(field.name)
                for field in schema
                if isinstance(field.dataType, data_type)
            )
            operator_patterns = [
                rf"(?:[<>!]?=|<>?|>)\s*{literal}",
                rf"(?:NOT\s+)?IN\s*\(\s*{literal}(?:\s*,\s*{literal})*\s*\)",
                rf"(?:NOT\s+)?BETWEEN\s+{literal}\s+AND\s+{literal}",
                rf"(?:NOT\s+)?LIKE\s+{_STRING_LITERAL}",
                r"IS\s+(?:NOT\s+)?NULL",
            ]
            condition_patterns.append(
                rf"(?:{column_pattern})\b\s*(?:{'|'.join(operator_patterns)})"
            )
            equality_patterns.append(rf"(?:{column_pattern})\b\s*=\s*{literal}")
        operand = rf"(?:[\s(]|NOT\b)*(?:{'|'.join(condition_patterns)})[\s)]*"
        self._cannot_fail = re.compile(
            rf"{operand}(?:(?:AND|OR)\b{operand})*", re.IGNORECASE
        ).fullmatch
        self._is_equality = re.compile(
            "|".join(equality_patterns), re.IGNORECASE
        ).fullmatch

    def safe(self, text: str) -> str:
        """Guard a predicate against errors. Same-type column-literal comparisons stay unguarded to allow pushdown."""
        if self._cannot_fail(text):
            return _parenthesize(text)
        # SQL has no general TRY, but try_add on a date turns any error in its operands into null. The lambda
        # prevents Spark from hoisting subexpressions of the predicate out of try_add.
        epoch_date = "DATE '1970-01-01'"
        return f"exists(array(0), _ -> try_add({epoch_date}, CAST({_parenthesize(text)} AS INT)) > {epoch_date})"

    def alternatives(self, predicates: Iterable[str]) -> list[str]:
        """Return safe predicates with an equivalent disjunction, merging each column's equalities into one ``IN``."""
        values_by_column = defaultdict(list)
        other_predicates = []
        for text in predicates:
            if self._is_equality(text):
                column, _, value = text.partition("=")
                values_by_column[column.strip()].append(value)
            else:
                other_predicates.append(self.safe(text))
        return [
            _parenthesize(f"{column} IN ({','.join(values)})")
            for column, values in values_by_column.items()
        ] + other_predicates


def any_of(predicates: Iterable[str], schema: StructType = FACT_SCHEMA) -> Column:
    """Combine valid predicates with OR, using a balanced tree to keep the expression shallow."""

    def build_or_tree(operands: list[str]) -> Column:
        if len(operands) <= 1:
            return F.expr(operands[0]) if operands else F.lit(False)
        return build_or_tree(operands[: len(operands) // 2]) | build_or_tree(
            operands[len(operands) // 2 :]
        )

    return build_or_tree(_PredicateCompiler(schema).alternatives(predicates))


class PredicateIndex:
    """Index of the policies' distinct valid predicates, each with a zero-based ``predicate_id`` in :attr:`table`.

    Tags rows with ``marks``, a bitset of the predicates they match. Decode it with
    :func:`matches_predicate` or :func:`matched_predicate_ids`.
    """

    def __init__(self, policies: DataFrame, schema: StructType = FACT_SCHEMA):
        spark = policies.sparkSession
        self._schema = schema
        self._texts = filter_valid_predicates(
            spark, collect_predicates(policies), schema
        )
        self.words = len(self._texts) // _IDS_PER_WORD + 1
        index_rows = [
            (text, predicate_id) for predicate_id, text in enumerate(self._texts)
        ]
        self.table = literal_frame(
            spark, index_rows, "filter_predicate string, predicate_id int"
        )

    def mark_and_measure(
        self, df: DataFrame, group_columns: Sequence[str], measures: Sequence[Column]
    ) -> DataFrame:
        """Aggregate ``measures`` by ``group_columns`` and ``marks``.

        Predicates that reference only the grouping columns are evaluated once per group instead of once per row.
        """
        row_level_ids, group_level_ids = self._split(group_columns)
        return self._mark(
            self._mark(df, row_level_ids)
            .groupBy(*group_columns, "marks")
            .agg(*measures),
            group_level_ids,
        )

    def mark_groups(self, df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        """Return one row per group, with ``marks`` holding the predicates that match any of its rows."""
        row_level_ids, group_level_ids = self._split(group_columns)
        groups = (
            self._mark(df, row_level_ids)
            .groupBy(*group_columns)
            .agg(self.combined(F.bit_or).alias("marks"))
        )
        return self._mark(groups, group_level_ids)

    def combined(self, agg_func) -> Column:
        """Aggregate a group's ``marks`` word by word with ``bit_or`` or ``bit_and``."""
        return F.array(*[agg_func(F.get("marks", word)) for word in range(self.words)])

    def _split(self, group_columns: Sequence[str]) -> tuple[list[int], list[int]]:
        """Split predicate ids into those that may reference a non-grouping column and those that cannot."""
        other_columns = [
            re.escape(name) for name in self._schema.names if name not in group_columns
        ]
        is_row_level = re.compile(
            "|".join([*other_columns, "identifier", r"\*"]), re.IGNORECASE
        ).search
        ids = range(len(self._texts))
        return [i for i in ids if is_row_level(self._texts[i])], [
            i for i in ids if not is_row_level(self._texts[i])
        ]

    def _mark(self, df: DataFrame, predicate_ids: Sequence[int]) -> DataFrame:
        """Evaluate the given predicates into ``marks``, chaining projections that are each small enough for codegen."""
        to_safe_sql = _PredicateCompiler(self._schema).safe
        bits_by_word = defaultdict(list)
        for i in predicate_ids:
            bits_by_word[i // _IDS_PER_WORD].append(
                f"IF({to_safe_sql(self._texts[i])}, {1 << i % _IDS_PER_WORD}, 0)"
            )
        # Repeat each expression so that subexpression elimination compiles it into its own method. Inlining a
        # hundred predicates makes a method too large for the JIT, and the scan runs eight times slower.
        word_exprs = {
            word: "(({0}) & ({0}))".format(" | ".join(bit_exprs))
            for word, bit_exprs in bits_by_word.items()
        }
        for start in range(0, self.words, _WORDS_PER_STEP):
            step_words = range(start, start + _WORDS_PER_STEP)
            step_exprs = [
                word_exprs.get(word, "0") if word in step_words else "0"
                for word in range(self.words)
            ]
            if "marks" in df.columns:
                df = with_columns_once(df, {"marks": F.col("marks")})
                step_exprs = [
                    f"get(marks, {word}) | {expr}"
                    for word, expr in enumerate(step_exprs)
                ]
            df = df.withColumn("marks", F.expr(f"array({', '.join(step_exprs)})"))
        return df


def matches_predicate(bitset: Column, predicate_id: Column) -> Column:
    """Return whether the bit for ``predicate_id`` is set in a ``marks`` bitset."""
    word = F.get(bitset, (predicate_id / _IDS_PER_WORD).cast("int"))
    return F.getbit(word, predicate_id % _IDS_PER_WORD) == 1


def matched_predicate_ids(bitset: Column) -> Column:
    """Decode a ``marks`` bitset into an array of matched predicate ids."""
    return F.filter(
        F.sequence(F.lit(0), F.size(bitset) * _IDS_PER_WORD - 1),
        lambda i: matches_predicate(bitset, i),
    )
