"""Extract the main text of web pages, using a conditional random field to label leaf blocks as content or boilerplate."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.crf import ChainCrf, Example, train_crf
from tillhouse.llm.html_blocks import Block, extract_block_features, parse_leaf_blocks
from tillhouse.llm.html_layouts import generate_layout_pages
from tillhouse.llm.sampling import in_sample
from tillhouse.llm.tasks import to_valid_utf8, with_arrow_columns

# Oversample because some pages are too long or lack the markup needed to infer labels.
_OVERSAMPLING_FACTOR = 3


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add ``text``, the newline-joined main content blocks of each full ``html`` page, and its length ``n_chars``.

    Scripts, styles and hidden elements are always excluded. Malformed markup is parsed on a best-effort basis, at
    any nesting depth. A null, empty or boilerplate-only page yields an empty string.
    """
    return with_arrow_columns(
        pages,
        to_valid_utf8("html"),
        partial(_extract, model),
        "text string, n_chars long",
    )


def main_text(html: str | None, model: ChainCrf) -> str:
    """Return the main text of a single page."""
    blocks = parse_leaf_blocks(html)
    return "\n".join(
        block.text
        for block, is_main in zip(blocks, model.decode(extract_block_features(blocks)))
        if is_main
    )


def train_extractor(
    pages: DataFrame,
    label_col: str | None = None,
    *,
    max_pages: int = 200,
    max_page_bytes: int = 2**16
) -> ChainCrf:
    """Fit the model on the built-in layouts plus up to ``max_pages`` sampled pages of at most ``max_page_bytes`` each.

    ``label_col`` names a column with each page's main text, one block per line; rows where it is null are skipped.
    If it is omitted, labels are inferred from pages that have an ``article`` element: blocks inside it count as
    main text unless they are marked as boilerplate.
    """
    df = pages.select(
        to_valid_utf8("html").alias("html"),
        (to_valid_utf8(label_col) if label_col else F.lit(None)).alias("wanted"),
    )
    df = df.filter("wanted IS NOT NULL") if label_col else df
    is_usable = (F.octet_length("html") <= max_page_bytes) & (
        F.col("html").contains("<article") | bool(label_col)
    )
    candidates = df.filter(
        is_usable
        & in_sample(_OVERSAMPLING_FACTOR * max_pages / max(df.count(), 1), "html")
    ).distinct()
    sample = (
        candidates.withColumn("order", F.xxhash64("html"))
        .orderBy("order")
        .limit(max_pages)
        .collect()
    )
    return train_crf(
        [
            _make_training_example(*page[:2])
            for page in [*generate_layout_pages(), *sample]
        ]
    )


def _extract(model: ChainCrf, pages: pa.Array) -> tuple[list[str], list[int]]:
    texts = [main_text(html, model) for html in pages.to_pylist()]
    return texts, list(map(len, texts))


def _make_training_example(html: str, target_text: str | None) -> Example:
    blocks = parse_leaf_blocks(html)
    if target_text is None:
        return extract_block_features(blocks), list(map(_is_marked_as_main, blocks))
    target_lines = {" ".join(line.split()) for line in target_text.split("\n")}
    return extract_block_features(blocks), [
        block.text in target_lines for block in blocks
    ]


def _is_marked_as_main(block: Block) -> bool:
    return (
        "in:article" in block.element.context
        and "furniture" not in block.element.context
    )
