"""Tests that text batching respects the byte limit and preserves every row."""

import pyarrow as pa

from terracelake.llm.batches import SLICE_BYTES, slice_by_size, apply_text_defaults


def test_slices_cover_all_texts_and_exceed_byte_limit_by_at_most_one_text():
    texts = [
        None,
        "",
        *["a" * (SLICE_BYTES // 3)] * 7,
        "b" * 3 * SLICE_BYTES,
        "c",
        None,
    ]
    batches = [texts[batch_slice] for batch_slice in slice_by_size(pa.array(texts))]
    assert [text for batch in batches for text in batch] == texts
    assert all(
        sum(len(text or "") for text in batch[:-1]) < SLICE_BYTES for batch in batches
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batches(batches):
        return (
            pa.record_batch([[len(batch)], [batch.nbytes]], ["rows", "bytes"])
            for batch in batches
        )

    length = SLICE_BYTES // 8
    texts = (
        apply_text_defaults(spark.newSession())
        .range(0, 100, 1, 1)
        .selectExpr(f"rpad(id, {length}) AS text")
    )
    batch_sizes = texts.mapInArrow(
        measure_batches, "rows bigint, bytes bigint"
    ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 100
    assert max(batch.bytes for batch in batch_sizes) < SLICE_BYTES + 2 * length


def test_defaults_do_not_override_explicit_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "1000")
    assert (
        apply_text_defaults(session).conf.get(
            "spark.sql.parquet.columnarReaderBatchSize"
        )
        == "1000"
    )
