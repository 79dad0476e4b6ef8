"""Corpus jobs. Each applies one operator with production settings to a full table in ``source_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from terracelake.llm.decontamination import compute_benchmark_overlap
from terracelake.llm.fingerprints import signature_to_hex, order_minhash
from terracelake.llm.main_text import extract_main_text, train_extractor
from terracelake.llm.mixing import MixtureLevel, Mixture, sample_mixture
from terracelake.llm.near_duplicates import find_near_duplicate_groups
from terracelake.llm.packing import SEQUENCE_LENGTH, with_input_ids, write_packed
from terracelake.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from terracelake.llm.tables import read_corpus
from terracelake.llm.tokens import Tokenizer
from terracelake.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, train_toxicity
from terracelake.llm.url_filter import ALLOW, BLOCK, alias_links, classify_urls
from terracelake.llm.warc import REVISIT
from terracelake.llm.web_archives import (
    read_entries,
    read_records,
    resolve_revisits,
    sha1_base32,
    write_packages,
)
from terracelake.operators.partitioning import repartition_small_input
from terracelake.scratch import materialize, new_scratch_dir

# Hold out 1 / HOLDOUT_MODULUS of the documents so the toxicity model can be evaluated on unseen labels.
HOLDOUT_MODULUS = 5
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Training mixture. Documents have no topic label, so domains are based on text length. Sources are weighted equally.
LONG_FORM_CHARS = 8_000
DOMAIN_WEIGHTS = {"general": 0.7, "long_form": 0.3}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the holdout labels."""
    documents_df = repartition_small_input(read_corpus(spark, source_dir, "documents"))
    scored_df = documents_df.select(
        "doc_id",
        train_corpus_toxicity_model(spark, source_dir).judge("text").alias("judged"),
    )
    predicted = (
        (col("judged.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    count_cols = "judged.n_hits", "judged.n_misspelled", "judged.n_cited"
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "judged.score",
        predicted,
        *count_cols,
    )


def packed_sequences(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    length: int = SEQUENCE_LENGTH,
    ranks_file: str | None = None,
) -> DataFrame:
    """Tokenize all documents, pack them into binary shards of fixed-length sequences, and read the shards back."""
    documents_df = read_corpus(spark, source_dir, "documents")
    output_dir = target_dir or new_scratch_dir(spark, "packed")
    return with_input_ids(
        write_packed(documents_df, output_dir, Tokenizer(spark, ranks_file), length)
    )


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's secrets and list them as ``kind:start:end``. The digest covers only pattern matches."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus(spark, source_dir, "documents")).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda secret: secret["kind"] != RANDOM)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def duplicate_groups(
    spark: SparkSession, source_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group near-duplicate documents whose shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_corpus(spark, source_dir, "documents"), shingle_words
    ).drop("n_rows")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the rule that matches its URL or one of its aliases."""
    pages_df = read_corpus(spark, source_dir, "pages")
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("verdict", "host", "path")
    )
    return classify_urls(pages_df, rules_df, alias_links(pages_df))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    documents_df, benchmark_df = (
        read_corpus(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return compute_benchmark_overlap(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the Order MinHash fingerprint of each document."""
    documents_df = repartition_small_input(read_corpus(spark, source_dir, "documents"))
    return documents_df.select(
        "doc_id", signature_to_hex(order_minhash("text")).alias("fingerprint")
    )


def archived_pages(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write all pages to web archive packages with deduplicated payloads, then read back each record's metadata."""
    packages = write_packages(
        read_corpus(spark, source_dir, "pages"),
        target_dir or new_scratch_dir(spark, "archives"),
    )
    records_df = read_records(read_entries(packages)).withColumn(
        "page_id", col("page_id").cast("bigint")
    )
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": sha1_base32("payload"),
        "holder": col("page_id"),
    }
    metadata_df = records_df.withColumns(payload_cols).select(
        "page_id", "record_type", "record_id", "refers_to", *payload_cols
    )
    refers_to = when(col("record_type") == REVISIT, col("holder")).alias("refers_to")
    resolved_df = resolve_revisits(metadata_df, list(payload_cols))
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages whose markup identifies the article."""
    pages_df = read_corpus(spark, source_dir, "pages")
    texts_df = repartition_small_input(pages_df).select(
        "page_id",
        "url",
        extract_main_text("html", train_extractor(pages_df)).alias("text"),
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mixed_documents(
    spark: SparkSession,
    source_dir: str,
    total_tokens: int | None = None,
    ranks_file: str | None = None,
) -> DataFrame:
    """Sample the training mixture, returning each document and its token count once per epoch it appears in."""
    documents_df = repartition_small_input(read_corpus(spark, source_dir, "documents"))
    n_tokens = Tokenizer(spark, ranks_file).count("text").alias("n_tokens")
    token_counts_df = documents_df.select(
        "doc_id", _infer_domain().alias("domain"), "lang", "source", n_tokens
    )
    return sample_mixture(
        materialize(token_counts_df, "counted"),
        "n_tokens",
        build_training_mixture(total_tokens, col("domain")),
    )


def train_corpus_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding the holdout labels."""
    train_labels_df = read_corpus(spark, source_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_corpus(spark, source_dir, "documents"), train_labels_df)


def build_training_mixture(
    total_tokens: int | None = None, domain: Column | None = None
) -> Mixture:
    """Build a mixture weighted by domain, language and source. By default, the domain is inferred from text length."""
    domain_level = MixtureLevel(
        _infer_domain() if domain is None else domain, DOMAIN_WEIGHTS
    )
    return Mixture(
        [
            domain_level,
            MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
            MixtureLevel("source"),
        ],
        total_tokens,
    )


def _infer_domain() -> Column:
    return when(F.length("text") >= LONG_FORM_CHARS, "long_form").otherwise("general")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
