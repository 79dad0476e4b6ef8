"""Helpers for building small corpus tables in tests. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from terracelake.llm.tables import CORPUS_SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id group tile row path tokens score kept n_words n_hit seeds text_key digest payload host rule verdict key "
    "secrets known tested toxic fold signature component_id shard number place"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that shares no phrase with the text of another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names conflict with the operators' internal columns."""
    return rows.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, with extra conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (page_id, url, html) tuples, with extra conflicting columns."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id bigint, url string, html string")
    )


def write_corpus(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``output_dir``; omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
