"""Small test corpora. All words and texts are synthetic."""

import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import as_tuples, make_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "ONE",
    "Émile İß\xa0x y",
    "\x00 a\x00",
    "🌿 中文 ٣",
]


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def documents(spark, texts) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def assert_operator_contract(operator, df: DataFrame, *internal_cols: str) -> None:
    """Assert that the operator overwrites conflicting columns and passes all others through.

    Duplicate rows must get identical results, and empty input must produce empty output with the same schema.
    """
    baseline_df = operator(df)
    added_cols = [name for name in baseline_df.columns if name not in df.columns]
    passthrough_cols = ["computed", "a.b", "_salt", *internal_cols]
    augmented_df = df.union(df).withColumns(
        dict.fromkeys([*map(str.upper, added_cols), *passthrough_cols], F.lit("mine"))
    )
    result = operator(augmented_df).toArrow()
    assert sorted(result.column_names) == sorted(baseline_df.columns + passthrough_cols)
    assert set(as_tuples(result.select(passthrough_cols))) == {
        ("mine",) * len(passthrough_cols)
    }
    assert sorted(map(repr, as_tuples(result.select(baseline_df.columns)))) == sorted(
        map(repr, as_tuples(baseline_df) * 2)
    )
    empty_df = operator(df.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.isEmpty()
