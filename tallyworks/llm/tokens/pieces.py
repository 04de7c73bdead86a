"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Labels, redactions and loss masks are given as spans of the original text, while a model segments
the normalized text. Normalization therefore records an alignment, which maps piece boundaries
back to original offsets. All three jobs run in a single pass without a shuffle.
"""

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from tallyworks.llm.batches import derive_columns
from tallyworks.llm.documents import doc_id, get_document_text
from tallyworks.llm.ragged import Ragged, lengths_to_bounds
from tallyworks.llm.tokens.normalizer import SPACE_MARK, Normalizer
from tallyworks.llm.tokens.vocabulary import SegmentCache, read_tokenizer

_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id`, EOS-terminated piece `ids`, and their `starts` and `ends`.

    Piece `i` covers bytes `starts[i]` to `ends[i]` (exclusive) of the UTF-8 text. The EOS id has
    an empty span, as do all but the last piece produced by a single character or normalization
    rule. A null or empty text yields only the EOS id.
    """
    model = _read_model(model_file)
    return derive_columns(
        docs,
        [doc_id()],
        get_document_text(),
        lambda texts: _get_cached_codec(model).encode(texts),
        _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Return each row's `doc_id` and `decoded` text, ignoring null `ids` arrays and elements."""
    model = _read_model(model_file)
    ids = coalesce(array_compact("ids"), F.array()).cast("array<int>")
    return derive_columns(
        encoded_df,
        [doc_id()],
        ids,
        lambda ids: [_get_cached_codec(model).decode(ids)],
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """Return the columns of `encode` plus the text `decoded` from the ids, in a single pass."""
    model = _read_model(model_file)

    def round_trip(texts: pa.Array) -> list:
        ids, starts, ends = _get_cached_codec(model).encode(texts)
        return [ids, starts, ends, _get_cached_codec(model).decode(ids)]

    return derive_columns(
        docs,
        [doc_id()],
        get_document_text(),
        round_trip,
        f"{_ENCODED_SCHEMA}, decoded string",
    )


def _read_model(model_file: str) -> bytes:
    """Read a model, raising ValueError before any job starts if its pieces cannot be aligned."""
    content = read_tokenizer(model_file)
    model = ModelProto.FromString(content)
    has_user_defined_symbols = any(
        piece.type == piece.USER_DEFINED for piece in model.pieces
    )
    if has_user_defined_symbols and model.normalizer_spec.precompiled_charsmap:
        raise ValueError(
            f"{model_file} exempts user-defined symbols from its character map"
        )
    if model.trainer_spec.treat_whitespace_as_suffix or model.trainer_spec.eos_id < 0:
        raise ValueError(
            f"{model_file} must put spaces before words and have an end id"
        )
    return content


class PieceCodec:
    """A model split into an offset-tracking normalizer and a segmenter for normalized text."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        self._decoder = SentencePieceProcessor(model_proto=content)
        self._normalize = Normalizer(ModelProto.FromString(content).normalizer_spec)
        model.normalizer_spec.CopyFrom(
            NormalizerSpec(add_dummy_prefix=False, remove_extra_whitespaces=False)
        )
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())
        self._piece_bytes = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        # BPE merges stay within words if no piece spans a word boundary.
        self._by_word = model.trainer_spec.model_type == TrainerSpec.BPE and not any(
            re.search("[^▁]▁", piece.piece) for piece in model.pieces
        )
        self._segment = SegmentCache(self._segment_anew, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return the piece ids, start offsets and end offsets of each text."""
        aligned_texts = [
            self._normalize(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        normalized = Ragged.of(
            pa.array([aligned.text for aligned in aligned_texts], pa.large_binary())
        )
        words, word_bounds = normalized.split(self._word_starts(normalized.values))
        ids, id_bounds = Ragged.of(self._segment(words), np.int32)
        sizes = np.where(ids < 0, -ids, self._piece_bytes[np.maximum(ids, 0)])
        ids = np.where(ids < 0, self._decoder.unk_id(), ids)

        # The EOS id maps to the extra end offset in each text's `origins`.
        text_ends = id_bounds[word_bounds[1:]]
        ids = np.insert(ids, text_ends, self._decoder.eos_id())
        piece_offsets = lengths_to_bounds(np.insert(sizes, text_ends, 1))[:-1]
        starts = np.concatenate([aligned.origins for aligned in aligned_texts])[
            piece_offsets
        ]
        bounds = id_bounds[word_bounds] + np.arange(len(word_bounds))
        ends = np.roll(starts, -1)
        ends[bounds[1:] - 1] = starts[bounds[1:] - 1]
        return [Ragged(values, bounds).to_lists() for values in (ids, starts, ends)]

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of ids to text."""
        rows = ids.to_numpy(zero_copy_only=False)
        return [self._decoder.decode(row) if len(row) else "" for row in rows]

    def _word_starts(self, text: np.ndarray) -> np.ndarray:
        """Flag the first space marker in each consecutive run, when encoding word by word."""
        is_marker = np.zeros(len(text), bool)
        if self._by_word:
            first, second, third = SPACE_MARK
            is_marker[:-2] = (
                (text[:-2] == first) & (text[1:-1] == second) & (text[2:] == third)
            )
            is_marker[3:] &= ~is_marker[:-3]
        return is_marker

    def _segment_anew(self, words: list[bytes]) -> list[bytes]:
        """Encode uncached words as packed ids.

        Unknown pieces vary in length, so each is stored as its negated byte length.
        """
        unk_id, packed = self._segmenter.unk_id(), []
        for word, ids in zip(
            words, self._segmenter.encode(words, num_threads=1) if words else []
        ):
            if unk_id in ids:
                pieces = self._segmenter.encode(word.decode(), out_type=str)
                ids = [
                    -len(piece.encode()) if i == unk_id else i
                    for i, piece in zip(ids, pieces)
                ]
            packed.append(array("i", ids).tobytes())
        return packed


@lru_cache(maxsize=1)
def _get_cached_codec(model: bytes) -> PieceCodec:
    """Return the cached codec shared by all tasks of a Python worker."""
    return PieceCodec(model)
