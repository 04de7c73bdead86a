"""Encode texts to token ids with a `tokenizers` file, word by word where that is equivalent."""

import json
import os
import re
import string
from array import array
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyworks.llm.ragged import Ragged, is_whitespace
from tallyworks.llm.tokens.vocabulary import SegmentCache

# Normalizers that never read context or merge characters across whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Pre-tokenizers that split on and drop all whitespace, and split between letters and punctuation.
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))

# Latin letters lie below this code point. They are always normalized independently of each other.
_END_OF_LATIN = 0x250


class TokenIdEncoder:
    """Encodes whole texts without added special tokens, truncation or padding."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self._by_word = _encodes_words_independently(config)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        punctuation = set(string.punctuation).difference("_", *added_tokens)
        self._is_mark = np.isin(np.arange(256), list(map(ord, punctuation)))
        self._spelling = self._spell_letters() if self._by_word else {}
        self._letters = frozenset(map(chr, self._spelling))
        self._model = self._tokenizer.model
        self._encode = SegmentCache(partial(map, self._encode_anew), pa.large_binary())

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text = Ragged.of(texts)
        is_word_start = is_whitespace(text.values)
        is_word_start[1:] |= _IS_LETTER.take(text.values[:-1]) & self._is_mark.take(
            text.values[1:]
        )
        segments, bounds = text.split(is_word_start & self._by_word)
        ids = Ragged.of(self._encode(segments), np.uint32)
        return Ragged(ids.values, ids.bounds[bounds])

    def _encode_anew(self, segment: bytes) -> bytes:
        """Encode an uncached segment. Latin-only words go straight to the model (3x as fast)."""
        word = segment.lstrip().decode()
        if word and self._letters.issuperset(word):
            ids = [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(segment.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _spell_letters(self) -> dict[int, str]:
        """Map Latin letters to their normalized, pre-tokenized form, skipping any that split."""
        normalizer = self._tokenizer.normalizer
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            (first, _), *rest = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
            if not rest:
                translation_table[ord(letter)] = first
        return translation_table


@lru_cache(maxsize=1)
def shared_encoder(content: bytes) -> TokenIdEncoder:
    """Return the cached encoder shared by all tasks of a Python worker."""
    return TokenIdEncoder(content)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizer_steps)
        and first in _WORD_PRE_TOKENIZERS
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in rest
        )
        and not any(
            token["single_word"] or re.search(r"\s|^\w+$", token["content"])
            for token in config["added_tokens"]
        )
    )
