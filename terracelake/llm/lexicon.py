"""Fuzzy matching of words against a lexicon using Levenshtein automata over a trie.

Each word's automaton has one bit vector per edit distance: bit ``i`` is set while the current trie prefix is within
that many edits of the word's first ``i`` letters. The automata for all words in a batch advance together, and a trie
branch is pruned as soon as none of them has an active state.
"""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

MAX_TERM_LETTERS = 28
# Regardless of weight, allow one edit for terms of 5+ letters and two for 9+. Shorter terms must match exactly,
# because a single edit too often produces another valid word.
EDIT_LENGTH_THRESHOLDS = (5, 9)
# Symbols used to replace or mask letters, which are therefore not treated as word delimiters.
OBFUSCATION_SYMBOLS = "@$*"

_MAX_WORD_LETTERS = MAX_TERM_LETTERS + len(EDIT_LENGTH_THRESHOLDS)
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_INVISIBLE_CHARS = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")


def normalize_spellings(spellings: Sequence[bytes]) -> list[str]:
    """Normalize case, full-width forms, leetspeak, invisible characters and repeated characters in UTF-8 words."""
    symbols = OBFUSCATION_SYMBOLS.encode()
    lines = b"".join(
        [spelling.strip(symbols) + b"\n" for spelling in spellings]
    ).translate(_LEETSPEAK_TABLE)
    normalized = unicodedata.normalize("NFKC", lines.decode(errors="replace")).lower()
    return _REPEATED_CHARS.sub(r"\1", _INVISIBLE_CHARS.sub("", normalized)).split("\n")[
        :-1
    ]


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    edits_below: int = 0
    term: int = -1


class Lexicon:
    """Weighted terms stored in a trie.

    ``common_words`` are never scored as misspellings (e.g. "crown" for "clown"). The more common words fuzzy-match
    a term, the lower the weight of its other fuzzy matches.
    """

    def __init__(
        self, weights: Mapping[str, float], common_words: Sequence[str] = ()
    ) -> None:
        self.terms = normalize_spellings([term.encode() for term in weights])
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in self.terms):
            raise ValueError(f"a term must have 1 to {MAX_TERM_LETTERS} letters")
        self._edits = [_max_edit_distance(term) for term in self.terms]
        # The trailing zero is the weight for term index -1, the no-match sentinel.
        self._weights = np.array([*weights.values(), 0.0])
        self._root = _Node()
        for term_index, term in enumerate(self.terms):
            node = self._root
            for letter in term:
                node = node.children.setdefault(letter, _Node())
                node.edits_below = max(node.edits_below, self._edits[term_index])
            node.term = term_index
        nearest, distances = self.nearest(common_words)
        self._innocent = {
            word for word, distance in zip(common_words, distances) if distance > 0
        }
        self._near_weights = self._weights / (
            1 + np.bincount(nearest[distances > 0], minlength=len(self._weights))
        )

    def weigh(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalized word's weight (0 if it matches no term) and whether it is a fuzzy match."""
        nearest, distances = self.nearest(words)
        weights = self._weights[nearest]
        for i in np.flatnonzero(distances > 0):
            weights[i] = (
                0
                if words[i] in self._innocent
                else self._near_weights[nearest[i]] / distances[i]
            )
        return weights, distances > 0

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each normalized word's nearest term, or -1 for both if none matches.

        Ties go to the highest weight, so that a low-confidence term does not mask a high-confidence one.
        """
        lengths = np.fromiter(map(len, words), np.uint32, len(words))
        masks = _build_letter_masks(words, set("".join(self.terms)))
        n_rows = len(EDIT_LENGTH_THRESHOLDS) + 1
        nearest = np.full(len(words), -1)
        distances = np.full(len(words), n_rows)
        active = np.flatnonzero(lengths <= _MAX_WORD_LETTERS)
        stack = [
            (
                self._root,
                active,
                [
                    np.full(len(active), (2 << edits) - 1, np.uint32)
                    for edits in range(n_rows)
                ],
            )
        ]
        while stack:
            node, active, state = stack.pop()
            for edits in range(self._edits[node.term] + 1 if node.term >= 0 else 0):
                matched = active[state[edits] >> lengths[active] & 1 == 1]
                has_higher_weight = (
                    self._weights[node.term] > self._weights[nearest[matched]]
                )
                improved = matched[
                    (distances[matched] > edits)
                    | ((distances[matched] == edits) & has_higher_weight)
                ]
                nearest[improved], distances[improved] = node.term, edits
            for letter, child in node.children.items():
                next_state = _advance_automaton(
                    state[: child.edits_below + 1], masks[letter][active]
                )
                if len(still_active := np.flatnonzero(next_state[-1])):
                    stack.append(
                        (
                            child,
                            active[still_active],
                            [row[still_active] for row in next_state],
                        )
                    )
        return nearest, np.where(nearest < 0, -1, distances)


def _max_edit_distance(term: str) -> int:
    return sum(len(term) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)


def _build_letter_masks(
    words: Sequence[str], alphabet: set[str]
) -> dict[str, np.ndarray]:
    """Map each letter to a bitmask per word marking the positions where it occurs."""
    code_points = np.array(words, "U32").view(np.uint32)
    return {
        letter: np.packbits(code_points == ord(letter), bitorder="little").view("<u4")
        for letter in alphabet
    }


def _advance_automaton(
    state: list[np.ndarray], match_masks: np.ndarray
) -> list[np.ndarray]:
    """Advance by one letter. A match is free; an insertion, substitution or deletion costs one edit."""
    next_state = [(state[0] & match_masks) << 1]
    for prev_row, row in zip(state, state[1:]):
        next_state.append(
            prev_row | ((row & match_masks) | prev_row | next_state[-1]) << 1
        )
    return next_state
