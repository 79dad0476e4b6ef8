"""End-to-end tests for the five pipeline stages, using a synthetic corpus with one test case per stage."""

import corpus_pipeline
from terracelake.llm.tables import read_corpus
from terracelake.scratch import materialize
from tests.llm.making import generate_text, with_conflicting_columns, write_corpus


def test_each_stage_takes_effect_and_preserves_schema(spark, tmp_path):
    benchmark_text = generate_text(-1, 30)
    texts = {doc_id: generate_text(doc_id + 10, 80) for doc_id in range(60)}
    texts |= {
        60: None,
        61: "",
        62: generate_text(5, 30_000),
        70: "you stupid idiot",
        71: f"{texts[3]} too",
        72: f"so {benchmark_text}",
    }
    rows = [
        (n, text, [None, "en", "en", "de"][n % 4], [None, "a", "a"][n % 3], None)
        for n, text in texts.items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[*rows, rows[0]], benchmark=[(1, benchmark_text)]
    )
    documents_df = input_df = with_conflicting_columns(
        read_corpus(spark, corpus_dir, "documents")
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, corpus_dir), name)
        assert documents_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            sorted(doc_id for (doc_id,) in documents_df.select("doc_id").collect())
        )
    clean_ids = list(range(63))
    assert ids_by_stage[:3] == [[0, *clean_ids, 71, 72], [*clean_ids, 72], clean_ids]
    assert set(ids_by_stage[3]) <= set(clean_ids) and ids_by_stage[3] != clean_ids
    packed_rows = corpus_pipeline.STAGES[-1][1](
        spark, documents_df, corpus_dir
    ).collect()
    assert (
        sorted(
            doc_id
            for row in packed_rows
            for doc_id, offset in zip(row.doc_ids, row.doc_offsets)
            if offset == 0
        )
        == ids_by_stage[3]
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
