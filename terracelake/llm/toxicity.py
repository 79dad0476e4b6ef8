"""Lexicon-based toxicity scoring with misspelling detection and context weighting.

A match inside quotation marks or near a word such as "said" is probably a citation, while one near "you" probably
targets a person. Labelled documents extend the lexicon to any language and calibrate the scoring model.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    length,
    lit,
    pmod,
    xxhash64,
)

from terracelake.functions import ColumnOrName
from terracelake.llm.batches import slice_by_size, split_batches
from terracelake.llm.lexicon import (
    OBFUSCATION_SYMBOLS,
    MAX_TERM_LETTERS,
    Lexicon,
    normalize_spellings,
)
from terracelake.llm.tables import bounded_sample
from terracelake.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedBatch
from terracelake.operators.dedup import first_per_key
from terracelake.operators.partitioning import repartition_small_input
from terracelake.scratch import materialize_with_metrics

# English insults used to seed the lexicon.
SEED_TERMS = (
    "asshole bastard bitch cretin dickhead dumbass fucker idiot imbecile jackass moron motherfucker scumbag "
    "shithead stupid wanker whore"
).split()
# Context cues for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = "you your yours yourself du dich dir dein deine tu toi vous votre tú eres usted".split()
REPORTED_SPEECH_WORDS = (
    "said says wrote called quote quoted word words term phrase insult slur sagte schrieb nannte wort begriff "
    "dit écrit traité mot terme dijo escribió llamó palabra término"
).split()
CONTEXT_WORDS = 5
# Log-odds that a match is abusive: the baseline, followed by the adjustment for each context type.
PLAIN = 1.5
ADDRESSED = 2.0
QUOTED = -3.5
REPORTED = -3.0
# Coefficients before training: intercept, total evidence, evidence per 100 words, and corrections for the
# contribution of misspellings to those two features.
DEFAULT_COEFFICIENTS = (-3.0, 2.5, 0.8, 0.0, 0.0)
TOXICITY_THRESHOLD = 0.5

_SCORE_SCHEMA = "score double, n_hits bigint, n_misspelled bigint, n_cited bigint"
_SEPARATORS = NOT_ALPHANUMERIC.translate(None, OBFUSCATION_SYMBOLS.encode())
_NUM_FOLDS = 3
_MAX_COMMON_WORDS = 30_000
# Priors: one word in a thousand is a toxic term, 95% of the documents containing a term are toxic, and each seed
# term gets a pseudocount of 20 toxic documents.
_TERM_ODDS = 1e-3
_TERM_PURITY = 0.95
_SEED_DOCUMENTS = 20
_MIN_TERM_WEIGHT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that map its matches to a toxicity probability."""

    lexicon: Lexicon
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS

    def judge(self, text: ColumnOrName) -> Column:
        """Score the full text, returning a struct of ``score`` (0 to 1), ``n_hits``, ``n_misspelled`` and ``n_cited``.

        The result depends only on the text, so duplicate rows get the same score. Null and empty texts have no matches.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            chunk_results = [
                _extract_features(texts[chunk], self.lexicon)
                for chunk in slice_by_size(texts)
            ]
            features, counts = map(np.concatenate, zip(*chunk_results))
            columns = [_sigmoid(features @ np.array(self.coefficients)), *counts.T]
            return pa.StructArray.from_arrays(
                columns, ["score", "n_hits", "n_misspelled", "n_cited"]
            )

        return arrow_udf(score_batch, _SCORE_SCHEMA)(text)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores below the threshold, preserving all columns."""
    return repartition_small_input(documents).filter(
        model.judge("text")["score"] < threshold
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    seed_terms: Sequence[str] = SEED_TERMS,
) -> ToxicityModel:
    """Train a model on up to ``max_examples`` documents. ``labels`` maps ``doc_id`` to ``toxic`` (0 or 1).

    The lexicon keeps the ``max_terms`` words most likely to be specific to toxic documents. The coefficients are
    fitted on out-of-fold lexicon matches to avoid overfitting to words that correlate with the labels by chance.
    Rows with a null id, label or text are ignored, conflicting labels resolve to toxic, and duplicates count once.
    Falls back to the seed lexicon and default coefficients if either class has no examples.
    """
    examples, n_toxic, n_clean = _sample_training_examples(
        documents, labels, max_examples
    )
    if not (n_toxic and n_clean):
        return ToxicityModel(Lexicon(dict.fromkeys(seed_terms, 1.0)))
    *fold_lexicons, lexicon = _mine_lexicons(examples, seed_terms, max_terms)

    def extract_out_of_fold_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, fold_lexicon in enumerate(fold_lexicons):
                for fold_batch in split_batches(
                    [batch.filter(pc.equal(batch["fold"], fold))]
                ):
                    features, _ = _extract_features(fold_batch["text"], fold_lexicon)
                    yield pa.record_batch(
                        [features.tolist(), fold_batch["toxic"]], ["features", "toxic"]
                    )

    training_data = examples.mapInArrow(
        extract_out_of_fold_features, "features array<double>, toxic boolean"
    ).toArrow()
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(
            np.array(training_data["features"].to_pylist()),
            training_data["toxic"].to_numpy(),
        ),
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, int, int]:
    """Return a sample of labelled texts with fold assignments, plus the toxic and clean counts.

    Texts are deduplicated per label by minimum shingle hash. Otherwise every rare word in a heavily duplicated
    toxic text would look like a toxic term.
    """

    def compute_min_shingle_hash(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            TokenizedBatch(texts[chunk], WHITE_SPACE).shingle_sets(5)
            for chunk in slice_by_size(texts)
        )
        return pa.array(
            np.concatenate(
                [shingles[bounds[:-1]] for shingles, bounds in shingle_sets]
            ).view(np.int64)
        )

    valid_labels = labels.select("doc_id", "toxic").dropna()
    sampled_labels = (
        bounded_sample(valid_labels, "doc_id", limit)
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    labelled_df = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(col("text").rlike(r"\S"))
    )
    hashed_df = labelled_df.withColumn(
        "family", arrow_udf(compute_min_shingle_hash, "bigint")("text")
    )
    fold = pmod(xxhash64("family"), lit(_NUM_FOLDS)).alias("fold")
    deduplicated_df = first_per_key(
        hashed_df, ["family", "toxic"], ["doc_id", "text"]
    ).select("text", "toxic", fold)
    examples, metrics = materialize_with_metrics(
        deduplicated_df, "examples", toxic=count_if("toxic"), all=count("*")
    )
    return (
        repartition_small_input(examples),
        metrics["toxic"],
        metrics["all"] - metrics["toxic"],
    )


def _mine_lexicons(
    examples: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> list[Lexicon]:
    """Return one lexicon per fold, mined with that fold held out, followed by one mined from all examples."""
    partial_counts = examples.mapInArrow(
        _count_words, "word string, fold bigint, toxic bigint, clean bigint"
    )
    folds = range(_NUM_FOLDS + 1)
    sum_exprs = [
        f"sum(IF(fold = {fold}, 0, {label})) AS {label}_{fold}"
        for fold in folds
        for label in ("toxic", "clean")
    ]
    n_toxic = col(f"toxic_{_NUM_FOLDS}")
    n_clean = col(f"clean_{_NUM_FOLDS}")
    word_counts, metrics = materialize_with_metrics(
        partial_counts.filter(length("word").between(2, MAX_TERM_LETTERS))
        .groupBy("word")
        .agg(*map(expr, sum_exprs)),
        "word-counts",
        toxic=F.sum(n_toxic),
        all=F.sum(n_toxic + n_clean),
    )
    toxic_rate = min(((metrics["toxic"] or 0) + 1) / ((metrics["all"] or 0) + 2), 0.9)
    frequent_df = word_counts.filter(
        (n_toxic + n_clean > 2) & (n_clean > n_toxic)
    ).orderBy(desc(n_toxic + n_clean), "word")
    common_words = (
        frequent_df.select("word")
        .limit(_MAX_COMMON_WORDS)
        .toArrow()["word"]
        .to_pylist()
    )
    seeds = normalize_spellings([term.encode() for term in seed_terms])
    is_seed = col("word").isin(seeds)
    pseudocount = is_seed.cast("int") * _SEED_DOCUMENTS
    weight_exprs = [
        _term_weight(
            col(f"toxic_{fold}") + pseudocount, col(f"clean_{fold}"), toxic_rate
        )
        for fold in folds
    ]
    weighted_df = word_counts.select("word", array(*weight_exprs).alias("weights"))
    candidates = weighted_df.filter(
        is_seed | (array_max("weights") >= _MIN_TERM_WEIGHT)
    )
    top_terms = candidates.orderBy(
        desc(is_seed), desc(col("weights")[_NUM_FOLDS]), "word"
    ).limit(max_terms)
    term_weights = dict.fromkeys(seeds, [1.0] * len(folds)) | dict(top_terms.collect())
    return [
        Lexicon(
            {
                term: weights[fold]
                for term, weights in term_weights.items()
                if weights[fold] >= _MIN_TERM_WEIGHT
            },
            common_words,
        )
        for fold in folds
    ]


def _term_weight(n_toxic: Column, n_clean: Column, toxic_rate: float) -> Column:
    """Return the probability that a word is a toxic term, times the smoothed toxic fraction of its documents."""
    log_likelihood_ratio = n_toxic * math.log(
        _TERM_PURITY / toxic_rate
    ) + n_clean * math.log((1 - _TERM_PURITY) / (1 - toxic_rate))
    return (
        (n_toxic + 1)
        / (n_toxic + n_clean + 2)
        / (1 + exp(-log_likelihood_ratio) / _TERM_ODDS)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each batch, by spelling and fold."""
    for batch in split_batches(batches):
        tokens, spellings = _tokenize(batch["text"])
        token_doc_keys = np.sort(
            tokens.codes.astype(np.int64) * len(batch) + tokens.owners
        )
        codes, doc_indices = np.divmod(
            token_doc_keys[np.diff(token_doc_keys, prepend=-1) > 0], len(batch)
        )
        bins = codes * _NUM_FOLDS + batch["fold"].to_numpy()[doc_indices]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        n_toxic, n_clean = (
            np.bincount(bins[mask], minlength=len(spellings) * _NUM_FOLDS)
            for mask in (is_toxic, ~is_toxic)
        )
        nonzero = np.flatnonzero(n_toxic + n_clean)
        columns = [
            pa.array(spellings, pa.string()).take(nonzero // _NUM_FOLDS),
            nonzero % _NUM_FOLDS,
            n_toxic[nonzero],
            n_clean[nonzero],
        ]
        yield pa.record_batch(columns, ["word", "fold", "toxic", "clean"])


def _tokenize(texts: pa.Array) -> tuple[TokenizedBatch, list[str]]:
    """Return the tokenized texts and their normalized vocabulary."""
    normalized = pc.replace_substring_regex(texts, "[“”„«»]", '"')
    tokens = TokenizedBatch(
        pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pN\pM\p{Cf}]", " "),
        _SEPARATORS,
    )
    return tokens, normalize_spellings(tokens.vocabulary.to_numpy(zero_copy_only=False))


def _extract_features(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's feature vector and its total, misspelled and cited match counts."""
    tokens, spellings = _tokenize(texts)
    weights, is_misspelling = lexicon.weigh(spellings)
    matches = np.flatnonzero((weights > 0)[tokens.codes])
    abuse_probs = _score_hit_context(tokens, pa.array(spellings, pa.string()), matches)
    misspelled = is_misspelling[tokens.codes[matches]]

    def sum_per_text(*arrays: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(tokens.owners[matches], values, len(texts))
                for values in arrays
            ]
        )

    match_scores = weights[tokens.codes[matches]] * abuse_probs
    scales = np.column_stack([np.ones(len(texts)), 100 / np.maximum(tokens.counts, 1)])
    evidence, exact_evidence = (
        np.log1p(sum_per_text(scores) * scales)
        for scores in (match_scores, match_scores * ~misspelled)
    )
    features = np.column_stack(
        [np.ones(len(texts)), evidence, evidence - exact_evidence]
    )
    return features, sum_per_text(
        np.ones(len(matches)), misspelled, abuse_probs < 0.5
    ).astype(np.int64)


def _score_hit_context(
    tokens: TokenizedBatch, spellings: pa.Array, matches: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each match is abusive from its context."""
    window = matches[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    doc_indices = tokens.owners[matches, None]
    context_codes = tokens.codes[
        window.clip(tokens.bounds[doc_indices], tokens.bounds[doc_indices + 1] - 1)
    ]
    addressed, reported = (
        pc.is_in(spellings, pa.array(cues))
        .to_numpy(zero_copy_only=False)[context_codes]
        .any(axis=1)
        for cues in (SECOND_PERSON_WORDS, REPORTED_SPEECH_WORDS)
    )
    quoted = _is_quoted(tokens.utf8, tokens.starts[matches])
    return _sigmoid(
        PLAIN
        + ADDRESSED * (addressed & ~quoted)
        + QUOTED * quoted
        + REPORTED * reported
    )


def _is_quoted(utf8: bytes, offsets: np.ndarray) -> np.ndarray:
    """Check whether each offset lies between opening and closing quotation marks on the same line."""
    quotes, newlines = (
        np.flatnonzero(np.frombuffer(utf8, np.uint8) == byte) for byte in b'"\n'
    )
    line = np.searchsorted(newlines, offsets)
    n_before_line, n_before_offset, n_before_eol = (
        np.searchsorted(quotes, pos)
        for pos in (newlines[line - 1], offsets, newlines[line])
    )
    return ((n_before_offset - n_before_line) % 2 == 1) & (
        n_before_eol > n_before_offset
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, L2-regularized towards the default coefficients."""
    prior = np.array(DEFAULT_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (predicted * (1 - predicted))[:, None]
        ) + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, features.T @ (is_toxic - predicted) + prior - coefficients
        )
        coefficients += step / max(1, np.abs(step).max() * 2)
    return tuple(coefficients.round(6).tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
