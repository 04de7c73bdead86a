"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer has three stages. The first decodes bytes into characters and special tokens, the
second splits characters into words as the pre-tokenizer regex does, and the third buffers a
word's suffix until no later merge can change it. BPE needs only bounded lookahead
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023), so the state space is finite.
It is too large to enumerate, so transitions are compiled lazily on first use.
"""

import codecs
import json
from enum import IntEnum
from functools import cache, lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from tokenizers import Tokenizer

from tallyworks.llm.ragged import is_whitespace

# Contraction suffixes that the byte-level regex treats as separate words.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A table of this many transitions takes about 130 MB, including its states.
_MOST_TRANSITIONS = 690_000

# A transition is packed into one integer: the next state, then the count in this many low bits.
_COUNT_BITS = 16
_COUNT_MASK = (1 << _COUNT_BITS) - 1

# Unicode has no whitespace above this code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000

# Sentinel that marks the end of a word in the second stage's output.
_WORD_BOUNDARY = ""


class CharacterClass(IntEnum):
    """The class of a character or of the word currently being read."""

    NONE = 0
    LETTER = 1
    NUMBER = 2
    OTHER = 3
    SPACE = 4
    CONTRACTION = 5


class TransducerState(NamedTuple):
    """The pending input buffered by each of the three stages."""

    partial: bytes = b""
    word: int = CharacterClass.NONE
    held: str = ""
    unsettled: str = ""


def validate_tokenizer(content: bytes) -> None:
    """Raise ValueError unless the tokenizer is plain byte-level BPE with the standard regex."""
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    special_tokens = [token["content"] for token in config["added_tokens"]]
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "only plain byte-level BPE without a normaliser can be compiled"
        )
    for token in config["added_tokens"]:
        text = token["content"]
        is_prefix = any(
            other != text and other.startswith(text) for other in special_tokens
        )
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_prefix or is_context_dependent or text.split() != [text]:
            raise ValueError(f"the added token {text!r} depends on its surroundings")


class Transducer:
    """Reads a text byte by byte, emitting a token count on each transition."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._specials = {token.content.encode() for token in added_tokens}
        self._special_prefixes = _get_proper_prefixes(self._specials)
        self._token_prefixes = _get_proper_prefixes(
            self._tokenizer.get_vocab(with_added_tokens=False)
        )
        self._alphabet = _build_byte_alphabet()
        self._kind = cache(self._probe_kind)
        self._token_ends = lru_cache(maxsize=1 << 16)(self._merge)
        self._may_end_space = np.zeros(256, bool)
        for character in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)):
            self._may_end_space[character.encode()[-1]] |= (
                self._kind(character) == CharacterClass.SPACE
            )
        self._forget()

    def run(self, state: TransducerState, text: bytes) -> tuple[TransducerState, int]:
        """Return the state after reading `text` and the number of tokens emitted."""
        state_id, count = self._walk(state, text)
        return self._states[state_id >> _COUNT_BITS], count

    def finish(self, state: TransducerState, text: bytes = b"") -> int:
        """Return the number of tokens emitted by reading `text` and flushing at end of input."""
        state_id, count = self._walk(state, text)
        if state_id not in self._final_counts:
            self._final_counts[state_id] = self._compile_end(
                self._states[state_id >> _COUNT_BITS]
            )
        return count + self._final_counts[state_id]

    def resets(self, text: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which the transducer resets, for any entry state.

        A reset occurs at whitespace that follows a non-whitespace character.
        """
        is_reset = is_whitespace(text)
        is_reset[1:] &= ~self._may_end_space.take(text[:-1])
        return is_reset

    def _walk(self, state: TransducerState, text: bytes) -> tuple[int, int]:
        transitions = self._transitions
        state_id = self._number(state)
        count = 0
        for byte in text:
            transition = transitions.get(state_id | byte)
            if transition is None:
                transition = self._add_transition(
                    self._states[state_id >> _COUNT_BITS], byte
                )
                transitions = self._transitions
            emitted = transition & _COUNT_MASK
            state_id = transition - emitted
            count += emitted
        return state_id, count

    def _add_transition(self, state: TransducerState, byte: int) -> int:
        if len(self._transitions) >= _MOST_TRANSITIONS:
            self._forget()
        next_state, emitted = self._compile(state, state.partial + bytes([byte]))
        transition = self._transitions[self._number(state) | byte] = (
            self._number(next_state) | emitted
        )
        return transition

    def _forget(self) -> None:
        self._states: list[TransducerState] = []
        self._numbers: dict[TransducerState, int] = {}
        self._transitions: dict[int, int] = {}
        self._final_counts: dict[int, int] = {}

    def _number(self, state: TransducerState) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states) << _COUNT_BITS
            self._states.append(state)
        return self._numbers[state]

    def _compile(
        self, state: TransducerState, unread: bytes, at_end: bool = False
    ) -> tuple[TransducerState, int]:
        """Consume `unread`, buffering any incomplete special token or UTF-8 character."""
        _, word_class, buffered, pending = state
        count = 0
        while unread and (at_end or unread not in self._special_prefixes):
            if special_token := next(filter(unread.startswith, self._specials), None):
                fragments = _flush_word(word_class, buffered)
                word_class = CharacterClass.NONE
                buffered = ""
                unread = unread[len(special_token) :]
                count = count + 1
            elif character := codecs.utf_8_decode(unread, "strict", at_end)[0][:1]:
                fragments, word_class, buffered = _split_words(
                    word_class, buffered, character, self._kind(character)
                )
                unread = unread[len(character.encode()) :]
            else:
                break
            pending, emitted = self._settle(pending, fragments)
            count += emitted
        return TransducerState(unread, word_class, buffered, pending), count

    def _compile_end(self, state: TransducerState) -> int:
        state, count = self._compile(state, state.partial, at_end=True)
        return (
            count
            + self._settle(state.unsettled, _flush_word(state.word, state.held))[1]
        )

    def _settle(self, pending: str, fragments: list[str]) -> tuple[str, int]:
        """Append characters and word boundaries to the pending suffix and count finalized tokens.

        For any continuation of the word, a token starts either at the current end or at an offset
        whose suffix is a token prefix. The tokens before such an offset match the tokenization
        of the text up to it, so the tokens common to all of these offsets are final.
        """
        count = 0
        for text in fragments:
            if text == _WORD_BOUNDARY:
                pending, count = "", count + len(self._token_ends(pending))
            else:
                pending += text.encode().decode("latin-1").translate(self._alphabet)
        finalized_ends = self._token_ends(pending)
        for offset in range(len(pending)):
            if finalized_ends and pending[offset:] in self._token_prefixes:
                finalized_ends = [
                    end
                    for end in self._token_ends(pending[:offset])
                    if end in finalized_ends
                ]
        return pending[max(finalized_ends, default=0) :], count + len(finalized_ends)

    def _merge(self, word: str) -> tuple[int, ...]:
        """Apply the BPE merges to a word and return the end offset of each token."""
        return tuple(
            accumulate(len(token.value) for token in self._model.tokenize(word))
        )

    def _probe_kind(self, character: str) -> CharacterClass:
        """Classify with the tokenizer's regex, whose Unicode version may differ from Python's."""
        for example, kind in (
            ("a", CharacterClass.LETTER),
            ("1", CharacterClass.NUMBER),
            ("!", CharacterClass.OTHER),
        ):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(example + character))
                == 1
            ):
                return kind
        return CharacterClass.SPACE


def _split_words(
    word_class: int, buffered: str, character: str, kind: CharacterClass
) -> tuple[list[str], int, str]:
    """Pre-tokenize one character and return the output fragments, word class and buffered text.

    Buffers an incomplete contraction or the last whitespace character, which joins the
    next word if it is a space.
    """
    if word_class == CharacterClass.CONTRACTION:
        if buffered + character in _CONTRACTIONS:
            return [buffered + character, _WORD_BOUNDARY], CharacterClass.NONE, ""
        if any(suffix.startswith(buffered + character) for suffix in _CONTRACTIONS):
            return [], word_class, buffered + character
        flushed = [buffered] if buffered == "'" else ["'", _WORD_BOUNDARY, buffered[1]]
        word_class = CharacterClass.OTHER if buffered == "'" else CharacterClass.LETTER
        fragments, word_class, buffered = _split_words(word_class, "", character, kind)
        return flushed + fragments, word_class, buffered
    if word_class == kind:
        return (
            ([buffered], word_class, character)
            if kind == CharacterClass.SPACE
            else ([character], word_class, "")
        )
    if buffered == " ":
        return [_WORD_BOUNDARY, buffered + character], kind, ""
    boundary_fragments = (
        [_WORD_BOUNDARY, buffered, _WORD_BOUNDARY] if buffered else [_WORD_BOUNDARY]
    )
    if kind == CharacterClass.SPACE:
        return boundary_fragments, kind, character
    if character == "'":
        return boundary_fragments, CharacterClass.CONTRACTION, character
    return [*boundary_fragments, character], kind, ""


def _flush_word(word_class: int, buffered: str) -> list[str]:
    """Return the fragments to flush at the end of a text or before a special token."""
    return (
        ["'", _WORD_BOUNDARY, buffered[1:], _WORD_BOUNDARY]
        if word_class == CharacterClass.CONTRACTION
        else [buffered, _WORD_BOUNDARY]
    )


def _get_proper_prefixes(strings: set[bytes] | dict[str, int]) -> set:
    return {string[:end] for string in strings for end in range(1, len(string))}


def _build_byte_alphabet() -> dict[int, int]:
    """Map space and non-printable bytes to their vocabulary code points, starting at U+0100."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {byte: 256 + index for index, byte in enumerate(invisible_bytes)}
