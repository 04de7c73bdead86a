"""Hashed word and character n-gram features, normalized by text length."""

from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.quality.texts import TextBatch
from tallyworks.llm.ragged import Ragged, lengths_to_bounds

_FEATURE_BITS = 18
NUM_FEATURES = 1 << _FEATURE_BITS

_MAX_CHAR_NGRAM_LENGTH = 3

# Added to a text's n-gram count when normalizing, to down-weight evidence from short texts.
_SMOOTHING = 20

# Fibonacci hashing: multiplying by 2^32 / golden ratio mixes all bits into the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def compute_weighted_sums(texts: TextBatch, weights: np.ndarray) -> np.ndarray:
    """Compute the dot product of each text's features and `weights` without building vectors."""
    return sum(
        Ragged(weights.take(group.values), group.bounds).reduce()
        / (group.lengths() + _SMOOTHING)
        for group in _iter_hashed_ngrams(texts)
    )


def iter_sparse_vectors(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse feature vector as (unique indices, values)."""
    feature_groups = [
        [group.values[start:end] for start, end in pairwise(group.bounds)]
        for group in _iter_hashed_ngrams(texts)
    ]
    for text_features in zip(*feature_groups):
        sizes = np.array([len(group) for group in text_features])
        indices, inverse = np.unique(np.concatenate(text_features), return_inverse=True)
        values = np.bincount(inverse, np.repeat(1 / (sizes + _SMOOTHING), sizes))
        yield indices, values.astype(np.float32)


def _iter_hashed_ngrams(texts: TextBatch) -> Iterator[Ragged]:
    """Yield, per n-gram type, the feature index of the n-gram ending at each word or character."""
    vocabulary = texts.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(crc32, vocabulary), np.uint32, len(vocabulary))
    unigrams = Ragged(hashes.take(texts.words.values), texts.words.bounds)
    bigrams = _extend_ngrams(unigrams, unigrams)
    # Map all repeated-word bigrams to one feature, so that the model can learn the pattern.
    bigrams.values[texts.is_stutter.values] = 0
    yield from map(_to_feature_indices, (unigrams, bigrams))

    joined_text = Ragged.of(texts.texts).values.tobytes().decode()
    code_points = Ragged(
        np.frombuffer(joined_text.encode("utf-32-le"), "<u4"),
        lengths_to_bounds(pc.utf8_length(texts.texts).to_numpy()),
    )
    char_ngrams = Ragged(code_points.values * _HASH_MULTIPLIER, code_points.bounds)
    for _ in range(1, _MAX_CHAR_NGRAM_LENGTH):
        char_ngrams = _extend_ngrams(char_ngrams, code_points)
        yield _to_feature_indices(char_ngrams)


def _extend_ngrams(ngrams: Ragged, tokens: Ragged) -> Ragged:
    """Compute (n+1)-gram hashes from n-gram hashes, without crossing text boundaries."""
    prefix_hashes = np.roll(ngrams.values, 1)
    prefix_hashes[ngrams.firsts()] = 0
    return Ragged(
        (prefix_hashes * np.uint32(31) + tokens.values) * _HASH_MULTIPLIER,
        ngrams.bounds,
    )


def _to_feature_indices(ngrams: Ragged) -> Ragged:
    return Ragged((ngrams.values >> (32 - _FEATURE_BITS)).view(np.int32), ngrams.bounds)
