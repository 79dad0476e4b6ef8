"""Tests for table size on disk."""

from terracelake.functions.keys import surrogate_key
from terracelake.sources.table import Table


def test_16_byte_surrogate_key_uses_under_20_bytes_on_disk(spark, tmp_path):
    keys_df = spark.range(20_000, numPartitions=1).select(
        surrogate_key("id").alias("key")
    )
    stored_df = Table(spark, str(tmp_path)).overwrite(keys_df)
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 20 * stored_df.count()
    )
