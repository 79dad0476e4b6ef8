"""Main-text extraction from web pages, using a conditional random field to label blocks as article or boilerplate.

Pages with an ``<article>`` element supply weak labels. Training examples are augmented by masking feature groups,
so that the model generalizes to pages without semantic markup.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length

from terracelake.functions import ColumnOrName, as_column
from terracelake.llm.batches import arrow_schema, rows_to_batches
from terracelake.llm.block_features import (
    ALL_LINKS,
    FURNITURE,
    IN_ARTICLE,
    extract_block_features,
)
from terracelake.llm.crf import LinearChainCRF, fit_crf
from terracelake.llm.html_blocks import Page
from terracelake.llm.tables import bounded_sample

# Prior weights based on HTML conventions. Training starts from these and regularizes toward them.
DEFAULT_EXTRACTOR = LinearChainCRF(
    {
        IN_ARTICLE: 4.0,
        "article:outside": -4.0,
        "main:outside": -3.0,
        FURNITURE: -20.0,
        "role:content": 1.0,
        "core:inside": 1.0,
        "core:outside": -0.5,
        "story:inside": 1.5,
        "story:outside": -1.0,
        "flow:body": 1.0,
        "flow:other": -4.0,
        "leaf:h1": 2.0,
        "links:2-thirds": -2.0,
        ALL_LINKS: -12.0,
        "text:notice": -3.0,
    }
)

_MASKED_FEATURE_GROUPS = (
    (),
    ("article:", "ancestor:"),
    ("article:", "main:", "ancestor:", "role:", "leaf:"),
)
_EXAMPLE_SCHEMA = "features array<string>, labels array<boolean>"


def train_extractor(
    pages: DataFrame,
    target_text: ColumnOrName | None = None,
    max_pages: int = 400,
    max_page_bytes: int = 200_000,
    stiffness: float = 0.01,
) -> LinearChainCRF:
    """Fit a model to the ``html`` of at most ``max_pages`` labelled pages of at most ``max_page_bytes`` each.

    Where ``target_text`` is given and not null, blocks matching one of its lines are labelled as article. Other
    pages are labelled from their article markup, or skipped if they have none. ``stiffness`` is the strength of the
    regularization toward ``DEFAULT_EXTRACTOR``, which is returned if there are no labelled pages.
    """
    target = lit(None).cast("string") if target_text is None else as_column(target_text)
    eligible = pages.select("html", target.alias("wanted")).filter(
        octet_length("html") <= max_page_bytes
    )
    labelled = eligible.filter(
        col("wanted").isNotNull() | col("html").rlike(r"(?i)<article\b")
    )
    schema = arrow_schema(_EXAMPLE_SCHEMA)
    sample = bounded_sample(labelled, "html", max_pages)
    examples = sample.mapInArrow(
        lambda batches: rows_to_batches(_generate_training_examples(batches), schema),
        _EXAMPLE_SCHEMA,
    ).collect()
    augmented_examples = [
        (
            [
                [name for name in block.split() if not name.startswith(masked_prefixes)]
                for block in features
            ],
            labels,
        )
        for features, labels in examples
        for masked_prefixes in _MASKED_FEATURE_GROUPS
    ]
    return fit_crf(augmented_examples, DEFAULT_EXTRACTOR, stiffness)


def extract_main_text(html: ColumnOrName, model: LinearChainCRF) -> Column:
    """Return the text of every block that the model labels as article, in page order, one block per line.

    The result depends only on the HTML, so duplicate rows get the same text. A null or empty page, or one without
    an article, gives an empty string.
    """

    def extract_page(page_html: str | None) -> str:
        page = Page(page_html or "")
        return "\n".join(
            block.text
            for block, is_article in zip(
                page.blocks, model.decode(extract_block_features(page))
            )
            if is_article
        )

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page(value.as_py()) for value in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return arrow_udf(extract_batch, "string")(html)


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[str], list[bool]]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        page = Page(row["html"])
        features = extract_block_features(page)
        if row["wanted"] is not None:
            target_lines = set(row["wanted"].split("\n"))
            labels = [block.text in target_lines for block in page.blocks]
        else:
            labels = [
                IN_ARTICLE in block and not {FURNITURE, ALL_LINKS} & set(block)
                for block in features
            ]
        if row["wanted"] is not None or any(labels):
            yield [" ".join(sorted(block)) for block in features], labels
