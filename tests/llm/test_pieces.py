"""Tests that token IDs, byte offsets and decoded text match the sentencepiece library."""

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from tallyworks.llm.queries import PIECE_MODEL
from tallyworks.llm.tokens import pieces
from tallyworks.llm.tokens.vocabulary import read_tokenizer
from tests.llm.corpus import make_edge_case_texts, documents, make_edge_case_rows, prose
from tests.support import to_multiset, make_df, to_tuples


def make_model_variant(
    rules=None, byte_fallback=True, unigram=False, **spec_overrides
) -> bytes:
    """Return the base model, serialized with different normalisation rules or model type."""
    model = ModelProto.FromString(read_tokenizer(PIECE_MODEL))
    if rules:
        spec = SentencePieceNormalizer(**rules).serialized_normalizer_spec()
        charsmap = NormalizerSpec.FromString(spec).precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
    model.normalizer_spec.MergeFrom(NormalizerSpec(**spec_overrides))
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    if unigram:
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    return model.SerializeToString()


OVERLAPPING_RULES = {
    "norm_map": [("a", "b"), ("aa", "Ω"), ("aaa", "x y"), ("the", ""), ("he", "z")]
}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"add_dummy_prefix": False},
        {"remove_extra_whitespaces": True},
        {"rules": {"rule_name": "nmt_nfkc"}, "remove_extra_whitespaces": True},
        {"rules": {"rule_name": "nfkc_cf"}, "byte_fallback": False},
        {"rules": OVERLAPPING_RULES},
        {"unigram": True},
    ],
    ids=str,
)
def test_ids_and_offsets_match_sentencepiece(options):
    model = make_model_variant(**options)
    texts = [*make_edge_case_texts(1500), prose(1, 500)]
    reference = SentencePieceProcessor(model_proto=model)
    columns = pieces.PieceCodec(model).encode(pa.array(texts))
    for text, ids, starts, ends in zip(
        texts, *(column.to_pylist() for column in columns)
    ):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert ids == [*expected["ids"], reference.eos_id()], text
        assert list(zip(starts, ends))[:-1] == expected["offsets"], text
        assert starts[-1] == ends[-1]


def test_offsets_refer_to_text_before_normalisation(spark, tmp_path):
    model_path = tmp_path / "folding.model"
    model_path.write_bytes(
        make_model_variant({"rule_name": "nmt_nfkc"}, remove_extra_whitespaces=True)
    )
    text = "  ﬁne   ｄａｙ "
    row = pieces.encode_and_decode(
        documents(spark, [(1, text, None)]), str(model_path)
    ).first()
    span_texts = [
        text.encode()[start:end].decode() for start, end in zip(row.starts, row.ends)
    ]
    assert (row.decoded, span_texts) == ("fine day", ["ﬁne", "   ｄａｙ", ""])


def test_edge_case_rows_round_trip(spark):
    reference = SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))
    encoded = [
        (doc_id, reference.encode(text or "", add_eos=True))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    result = pieces.encode(documents(spark, make_edge_case_rows()), PIECE_MODEL)
    assert [row[:2] for row in to_tuples(result)] == encoded
    for (_, text, _), (_, _, starts, ends) in zip(
        make_edge_case_rows(), to_tuples(result)
    ):
        assert [*starts, len((text or "").encode())] == [0, *ends]
    decoded = [(doc_id, reference.decode(ids)) for doc_id, ids in encoded]
    assert to_tuples(pieces.decode(result, PIECE_MODEL)) == decoded


def test_decoding_skips_nulls_and_replaces_invalid_utf8(spark):
    rows = [(1, None), (2, []), (3, [264, None, 2]), (4, [3 + 0xC3, 264])]
    decoded = pieces.decode(
        make_df(spark, "doc_id int, ids array<bigint>", rows), PIECE_MODEL
    )
    assert to_multiset(decoded) == to_multiset([(1, ""), (2, ""), (3, "a"), (4, "� a")])


def test_rejects_model_with_whitespace_as_suffix(spark, tmp_path):
    model = ModelProto.FromString(make_model_variant())
    model.trainer_spec.treat_whitespace_as_suffix = True
    (tmp_path / "suffix.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="spaces before words"):
        pieces.encode(documents(spark, []), str(tmp_path / "suffix.model"))
