"""Heuristic labelling functions that vote good or bad, or abstain. They are noisy and overlap."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tallyworks.llm.quality.texts import TextBatch
from tallyworks.llm.ragged import Ragged

# Alphanumeric runs joined by single punctuation marks, with ordinary surrounding punctuation.
_PLAIN_WORD_PATTERN = (
    r"""^\pP?[\pL\pM\pN]+(\pP[\pL\pM\pN]+)*[\p{Pe}\p{Pf}"']?\pP?[\p{Pe}\p{Pf}"']?$"""
)
_LOWER_CASE_WORD_PATTERN = r"^\pL?[\p{Ll}\p{Lo}\pM]+\pP?$"


class Labeller(NamedTuple):
    """A labelling function that thresholds the fraction of a text's words counted by `flawed`.

    Votes -1 above `bad_above`, 1 below `good_below`, and 0 (abstain) otherwise or on texts with
    fewer than `min_words` words. The absence of one specific defect is weak evidence of quality,
    so most labellers never vote 1.
    """

    flawed: Callable[[TextBatch], np.ndarray]
    bad_above: float
    good_below: float = 0.0
    min_words: int = 3

    def votes(self, texts: TextBatch) -> np.ndarray:
        """Return the vote for each text."""
        flawed_ratio = self.flawed(texts) / np.maximum(texts.n_words, 1)
        votes = (flawed_ratio < self.good_below).astype(int) - (
            flawed_ratio > self.bad_above
        )
        return votes * (texts.n_words >= self.min_words)


def _make_match_counter(pattern: str) -> Callable[[TextBatch], np.ndarray]:
    return lambda texts: texts.n_matching(pattern)


def _make_non_prose_counter(pattern: str) -> Callable[[TextBatch], np.ndarray]:
    """Build a counter of words that do not match `pattern` or that repeat the previous word."""
    return lambda texts: texts.n_words - texts.n_matching(
        pattern, among=~texts.is_stutter.values
    )


def _score_low_diversity(texts: TextBatch) -> np.ndarray:
    """Return word count * (1 - Heaps' law exponent); the exponent is nearly length-independent."""
    frequencies, bounds = texts.frequencies
    distinct_counts = np.rint(Ragged(1 / frequencies, bounds).reduce())
    return texts.n_words * (
        1 - np.log(distinct_counts.clip(min=1)) / np.log(texts.n_words.clip(min=2))
    )


def _get_max_word_frequency(texts: TextBatch) -> np.ndarray:
    return texts.frequencies.reduce(np.maximum)


LABELLERS = {
    "plain_prose": Labeller(
        _make_non_prose_counter(_PLAIN_WORD_PATTERN), 0.35, good_below=0.2, min_words=12
    ),
    "lower_case_prose": Labeller(
        _make_non_prose_counter(_LOWER_CASE_WORD_PATTERN),
        0.45,
        good_below=0.3,
        min_words=16,
    ),
    "symbols": Labeller(lambda texts: texts.n_symbols, 0.2),
    "bare_marks": Labeller(_make_match_counter(r"^[^\pL\pN]+$"), 0.25, min_words=5),
    "runs_of_marks": Labeller(_make_match_counter(r"[\pP\pS]{3}|[!?]{2}"), 0.25),
    "capitals": Labeller(_make_match_counter(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"), 0.5),
    "repeated_passages": Labeller(
        lambda texts: texts.n_repeat_words, 0.6, min_words=16
    ),
    "stutter": Labeller(lambda texts: texts.is_stutter.reduce(), 0.4),
    "commonest_word": Labeller(_get_max_word_frequency, 0.2, min_words=30),
    "variety": Labeller(_score_low_diversity, 0.25, good_below=0.15, min_words=10),
}
