"""Test lexicon matches against brute-force edit distance and scores against held-out labels. Insults are synthetic."""

import random

from pyspark.sql.functions import col

from terracelake.llm.lexicon import Lexicon, normalize_spellings
from terracelake.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    drop_toxic,
    train_toxicity,
)
from tests.comparing import collect_sorted_rows
from tests.llm.making import make_documents_df, generate_text

UNTRAINED_MODEL = ToxicityModel(Lexicon(dict.fromkeys(SEED_TERMS, 1.0)))
SYNTHETIC_INSULTS = ["grumblewort", "snorkax", "flerzig", "quoxwallop"]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_automata_edit_distances_match_brute_force():
    rng = random.Random(1)
    terms = sorted(
        {
            "".join(rng.choices(["ab", "ba", "cé"], k=rng.randint(1, 6)))
            for _ in range(40)
        }
    )
    words = [
        "",
        "ab" * 40,
        *("".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(300)),
    ]
    words += [
        term[:offset] + inserted + term[offset + n_deleted :]
        for term in terms
        for offset, n_deleted, inserted in [(0, 1, ""), (3, 2, "c"), (9, 0, "aa")]
    ]
    term_indices, distances = Lexicon(dict.fromkeys(terms, 1.0)).nearest(words)
    for word, term_index, distance in zip(words, term_indices, distances):
        match_distances = [
            d
            for term in terms
            if (d := edit_distance(word, term)) <= (len(term) >= 5) + (len(term) >= 9)
        ]
        assert distance == min(match_distances, default=-1)
        assert distance < 0 or edit_distance(word, terms[term_index]) == distance


def test_normalizes_obfuscated_spellings_and_ignores_common_words():
    assert (
        normalize_spellings(
            [
                word.encode()
                for word in [
                    "1D10T",
                    "idiooooot",
                    "id\u200biot",
                    "ｉｄｉｏｔ",
                    "idiot***",
                ]
            ]
        )
        == ["idiot"] * 5
    )
    weights, _ = Lexicon({"clown": 1.0}, ["crown"]).weigh(
        ["clown", "crown", "klown", "cloud"]
    )
    assert weights.tolist() == [1.0, 0.0, 0.5, 0.0]


def test_misspelled_low_weight_terms_match_with_reduced_weight():
    # The terms and their misspellings are synthetic test data.
    lexicon = Lexicon({"snorkax": 0.5, "grumblewort": 0.8}, ["snorkat"])
    weights, misspelled = lexicon.weigh(
        ["snorkax", "snrkax", "grumblwort", "grmblwort", "snorkat"]
    )
    assert weights.tolist() == [0.5, 0.25, 0.8, 0.4, 0.0]
    assert misspelled[:4].tolist() == [False, True, True, True]


def test_edit_distance_ties_resolve_to_highest_weight_term():
    # The terms and their misspelling are synthetic test data.
    terms = [("flerzig", 1.0), ("flerzog", 0.3)]
    for ordered_terms in (terms, terms[::-1]):
        weights, _ = Lexicon(dict(ordered_terms)).weigh(["flerzug", "flerzog"])
        assert weights.tolist() == [1.0, 0.3]


def test_context_separates_abuse_from_quotation(spark):
    toxic_texts = [
        "You are an idiot.",
        "you st*pid imbecille",
        "¡M0ron! What a basterd",
        f"{generate_text(1, 40_000)} {'you idiot ' * 5}",
    ]
    clean_texts = [
        'They wrote "you are an idiot" on the wall.',
        "The word “moron” is an insult.",
        generate_text(2, 50),
        "",
        None,
        "*",
    ]
    documents_df = make_documents_df(
        spark,
        [
            *((1, text) for text in toxic_texts),
            *((None, text) for text in clean_texts * 2),
        ],
    )
    filtered_df = drop_toxic(documents_df, UNTRAINED_MODEL)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(None,)] * 2 * len(
        clean_texts
    )


def test_training_learns_new_terms_and_matches_their_misspellings(spark):
    rng = random.Random(2)

    def make_text(doc_id: int, transform_term=str) -> str:
        insults = (
            map(transform_term, rng.choices(SYNTHETIC_INSULTS, k=3))
            if doc_id % 5 == 0
            else ()
        )
        return " ".join(
            [generate_text(doc_id, 30), *insults, generate_text(-doc_id, 30)]
        )

    duplicate_text = make_text(5)
    training_rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(1, 400)),
        *((5 * n, duplicate_text) for n in range(100, 130)),
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id, _ in training_rows),
        (None, 1),
        (7, None),
        (10, 1),
        (900, 1),
    ]
    documents_df = make_documents_df(
        spark, [*training_rows, (900, None), (None, "x"), training_rows[0]]
    )
    model = train_toxicity(
        documents_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert set(SYNTHETIC_INSULTS) <= set(model.lexicon.terms)
    assert len(set(duplicate_text.split()) & set(model.lexicon.terms)) < 6

    holdout_rows = [
        (doc_id, make_text(doc_id, lambda term: term[:2] + term[3:]))
        for doc_id in range(1_000, 1_100)
    ]
    scores_df = make_documents_df(spark, holdout_rows).select(
        "doc_id", model.judge("text")["score"].alias("score")
    )
    assert (
        scores_df.filter((col("score") >= 0.5) != (col("doc_id") % 5 == 0)).count() <= 1
    )
