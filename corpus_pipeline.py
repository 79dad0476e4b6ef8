"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus table directory. All but the last
preserve their input schema, regardless of column names. Null and empty texts pass the three filters and are packed
as a single EOS token. Very long texts are evaluated in full and split into chunks for packing. Duplicate rows are
removed in the second stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from terracelake.llm.decontamination import drop_contaminated
from terracelake.llm.jobs import train_corpus_toxicity_model, build_training_mixture
from terracelake.llm.mixing import sample_mixture
from terracelake.llm.near_duplicates import drop_near_duplicates
from terracelake.llm.packing import with_input_ids, write_packed
from terracelake.llm.tables import read_corpus
from terracelake.llm.tokens import Tokenizer
from terracelake.llm.toxicity import drop_toxic
from terracelake.operators.partitioning import repartition_small_input
from terracelake.scratch import materialize, new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target token weights, using the input token count as the budget."""
    return sample_mixture(
        repartition_small_input(docs),
        Tokenizer(spark).count("text"),
        build_training_mixture(),
        epoch=None,
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as binary shards of packed token ids, and return one row per sequence."""
    return with_input_ids(
        write_packed(docs, new_scratch_dir(spark, "packed"), Tokenizer(spark))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the checkpoint directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
