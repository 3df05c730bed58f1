"""Extract the main content of web pages using minimum-cut labelling.

A logistic classifier gives each block the log-odds of being content, which is the difference between
the costs of its two labels. These become the source and sink capacities. Edges between adjacent
blocks and between DOM siblings penalize assigning them different labels. The minimum cut is then
the optimal labelling of the whole page: a short line between two paragraphs is kept, and a long
sentence inside a menu is dropped. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    contains,
    explode,
    least,
    lit,
    log1p,
    octet_length,
    right,
    rint,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pawledger.llm.columns import convert_in_slices, sanitize_text
from pawledger.llm.html_blocks import BLOCK_TYPE, parse_blocks
from pawledger.llm.min_cut import source_side
from pawledger.storage.workspace import materialize

# Hand-tuned coefficients in log-odds per unit of each feature. `fit_block_weights` learns them from labelled pages.
BLOCK_WEIGHTS = {
    "bias": -2.5,
    "in_article": 5.0,
    "beside_article": -4.5,
    "in_content_box": 1.5,
    "beside_main_box": -2.5,
    "in_furniture": -18.0,
    "link_share": -5.5,
    "log_length": 0.9,
    "is_paragraph": 0.8,
    "is_title": 1.5,
    "ends_sentence": 0.5,
    "reads_like_notice": -3.5,
}
SMOOTHNESS = 1.5

_BOILERPLATE_NOTICE_PATTERN = r"(?i)©|\b(copyright|all rights reserved|cookies|privacy policy|terms of (use|service)|advertisement)\b"
_MAX_BOILERPLATE_NOTICE_CHARS = 300
_CAPACITY_SCALE = 1_000
_SIBLING_WEIGHT = 0.4


def extract_main_text(
    pages: DataFrame,
    weights: Mapping[str, float] = BLOCK_WEIGHTS,
    smoothness: float = SMOOTHNESS,
    *,
    separator: str = " ",
    html_column: str = "html",
) -> DataFrame:
    """Add a `text` column with each page's content blocks in document order, joined by `separator`.

    Within a block, character references are decoded and whitespace is collapsed. A null page, or one
    without content, yields an empty string. Malformed HTML is parsed on a best-effort basis. Ties in
    the cut are resolved as boilerplate. With `smoothness` 0, labels depend only on the classifier.
    """
    blocks = col("text")

    def score_block(block: Column) -> Column:
        log_odds = sum(
            weights[name] * feature for name, feature in _block_features(block).items()
        )
        return rint(log_odds * _CAPACITY_SCALE).cast("long")

    @arrow_udf("array<boolean>")
    def label_blocks(
        gains: pa.Array, parents: pa.Array, distances: pa.Array
    ) -> pa.Array:
        graphs = (
            [value.values.to_numpy().tolist() for value in page]
            for page in zip(gains, parents, distances)
        )
        labels = [
            source_side(
                page_gains, _build_smoothness_edges(*tree, smoothness * _CAPACITY_SCALE)
            )
            for page_gains, *tree in graphs
        ]
        return pa.array(labels, pa.list_(pa.bool_()))

    is_content = label_blocks(
        transform(blocks, score_block), blocks["parent"], blocks["distance"]
    )
    content = zip_with(is_content, blocks["text"], lambda keep, text: when(keep, text))
    return pages.withColumn("text", extract_blocks(html_column)).withColumn(
        "text", array_join(content, separator)
    )


def extract_blocks(html: Column | str) -> Column:
    """Return a page's visible text blocks as an array column; see `html_blocks.parse_blocks`."""
    return_type = f"array<{BLOCK_TYPE}>"
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def parse(pages: pa.Array) -> pa.Array:
        return pa.array([parse_blocks(page) for page in pages.to_pylist()], arrow_type)

    return convert_in_slices(sanitize_text(html), lambda: parse, return_type)


def fit_block_weights(
    pages: DataFrame, *, max_pages: int = 10_000, penalty: float = 1e-3
) -> dict[str, float]:
    """Fit the block classifier on up to `max_pages` pages with `html` and ground-truth `main_text`.

    A block is content if it occurs in the main text as whole words. Returns the defaults if there are no blocks.
    """
    sample = (
        pages.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html"), "main_text")
        .limit(max_pages)
    )
    blocks = sample.select("main_text", explode(extract_blocks("html")).alias("block"))
    is_content = contains(
        *(concat(lit(" "), text, lit(" ")) for text in ("main_text", "block.text"))
    )
    features = _block_features(col("block"))
    training_df = blocks.select(
        is_content.cast("double").alias("label"),
        array_to_vector(array(*features.values())).alias("features"),
    )
    training_df = materialize(training_df, "labelled-blocks")
    if training_df.isEmpty():
        return dict(BLOCK_WEIGHTS)
    model = LogisticRegression(regParam=penalty, standardization=False, maxIter=50).fit(
        training_df
    )
    return {
        **dict(zip(features, model.coefficients.toArray().tolist())),
        "bias": model.intercept,
    }


def _block_features(block: Column) -> dict[str, Column]:
    text, tag = block["text"], block["tag"]
    length = octet_length(text)
    features = {
        "bias": lit(1),
        **{
            name: block[name]
            for name in (
                "in_article",
                "beside_article",
                "in_content_box",
                "beside_main_box",
            )
        },
        "in_furniture": block["in_furniture"],
        "link_share": block["link_share"],
        # Approximate the word count from the byte length, which also works for scripts without spaces.
        "log_length": log1p(least(length, lit(600)) / 6),
        "is_paragraph": tag.isin("p", "blockquote", "pre"),
        "is_title": tag == "h1",
        "ends_sentence": right(text, lit(1)).isin(*".!?。…”"),
        "reads_like_notice": (length <= _MAX_BOILERPLATE_NOTICE_CHARS)
        & text.rlike(_BOILERPLATE_NOTICE_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _build_smoothness_edges(
    parents: list[int], distances: list[int], strength: float
) -> list[tuple[int, int, int]]:
    """Connect each block to its predecessor, with a weight that decays with distance, and to its previous sibling."""
    edges, last_child = [], {}
    for block, (parent, distance) in enumerate(zip(parents, distances)):
        if block:
            edges.append((block - 1, block, round(strength / max(distance - 1, 1))))
        if last_child.get(parent, block) < block - 1:
            edges.append((last_child[parent], block, round(strength * _SIBLING_WEIGHT)))
        last_child[parent] = block
    return edges
