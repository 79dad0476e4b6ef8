"""Corpus tables, each stored as a file or directory at ``<source_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from terracelake.functions import ColumnOrName
from terracelake.llm.batches import apply_text_defaults

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, and configure the session's batch sizes for long texts."""
    return (
        apply_text_defaults(spark)
        .read.schema(CORPUS_SCHEMAS[name])
        .parquet(f"{source_dir}/{name}.parquet")
    )


def bounded_sample(rows: DataFrame, key: ColumnOrName, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of ``key``.

    Rows are prefiltered to about twice the limit, so the final top-k stays small regardless of the partition count.
    """
    hash_bucket = pmod(xxhash64(key), lit(max(rows.count(), 1)))
    return rows.filter(hash_bucket < 2 * limit).orderBy(hash_bucket, key).limit(limit)
