"""Whitespace tokenization and exact count statistics for a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.ragged import Ragged, lengths_to_bounds, is_whitespace

SYMBOLS = b"#*$%&|<>"

# Word n-gram length for repetition detection; must be a power of two.
WINDOW_WORDS = 8

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


class TextBatch:
    """A batch of texts whose `words` are dictionary-encoded as indices into a shared `vocabulary`.

    Word-level properties are computed once per distinct word. Each count is an array with one
    value per text.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        text_bytes = Ragged.of(texts)
        in_word = ~is_whitespace(text_bytes.values)
        continues_word = np.append(False, in_word) & np.append(in_word, False)
        continues_word[text_bytes.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        words = Ragged(
            text_bytes.values.compress(in_word), lengths_to_bounds(ends - starts)
        )
        encoded = words.to_binary().dictionary_encode()
        self.vocabulary = encoded.dictionary.view(pa.large_string())
        self.words = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(starts, text_bytes.bounds)
        )

    def total(
        self, vocab_values: np.ndarray | pa.Array, among: np.ndarray | bool = True
    ) -> np.ndarray:
        """Look up each word in `vocab_values` and sum per text, optionally masked by `among`."""
        values = np.asarray(vocab_values).take(self.words.values) * among
        return Ragged(values, self.words.bounds).reduce()

    def n_matching(self, pattern: str, among: np.ndarray | bool = True) -> np.ndarray:
        """Count the words that contain a match for the regular expression."""
        return self.total(pc.match_substring_regex(self.vocabulary, pattern), among)

    @cached_property
    def n_words(self) -> np.ndarray:
        """The number of words, delimited by ASCII whitespace."""
        return self.words.lengths()

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points within words."""
        return self.total(pc.utf8_length(self.vocabulary))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """The number of characters that are in `SYMBOLS`."""
        vocab_bytes, bounds = Ragged.of(self.vocabulary)
        return self.total(Ragged(_IS_SYMBOL.take(vocab_bytes), bounds).reduce())

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """The number of non-blank lines that duplicate an earlier line."""
        texts = self.texts.cast(pa.large_binary()).to_pylist()
        non_blank_lines = (
            list(filter(bytes.strip, text.split(b"\n"))) for text in texts
        )
        return np.array([len(lines) - len(set(lines)) for lines in non_blank_lines])

    @cached_property
    def is_stutter(self) -> Ragged:
        """For each word, whether it repeats the previous word."""
        is_repeat = np.diff(self.words.values, prepend=-1) == 0
        is_repeat[self.words.firsts()] = False
        return Ragged(is_repeat, self.words.bounds)

    @cached_property
    def frequencies(self) -> Ragged:
        """For each word, the number of occurrences in its text."""
        return Ragged(
            np.bincount(self._word_names).take(self._word_names), self.words.bounds
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words covered by n-grams of length `WINDOW_WORDS` that repeat in their text.

        Uses prefix doubling: each n-gram's id is derived from the ids of its halves, which avoids
        hash collisions. Only n-grams whose halves both repeat are considered.
        """
        ngram_ids = np.where(self.frequencies.values > 1, self._word_names, -1).astype(
            np.int64
        )
        width = 1
        while width < WINDOW_WORDS:
            starts = np.flatnonzero(
                (ngram_ids[:-width] >= 0) & (ngram_ids[width:] >= 0)
            )
            pair_ids = _factorize(
                ngram_ids[starts] * len(ngram_ids) + ngram_ids[starts + width]
            )
            ngram_ids = np.full(len(ngram_ids), -1)
            ngram_ids[starts] = np.where(
                np.bincount(pair_ids).take(pair_ids) > 1, pair_ids, -1
            )
            width *= 2
        is_covered = np.zeros(len(ngram_ids), bool)
        is_covered[
            np.flatnonzero(ngram_ids >= 0)[:, None] + np.arange(WINDOW_WORDS)
        ] = True
        return Ragged(is_covered, self.words.bounds).reduce()

    @cached_property
    def _word_names(self) -> np.ndarray:
        """For each word, an integer id unique to its (text, vocabulary entry) pair."""
        return _factorize(
            self.words.row_numbers() * len(self.vocabulary) + self.words.values
        )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Encode distinct values as consecutive integers starting at 0."""
    return pa.array(values).dictionary_encode().indices.to_numpy()
