"""Sentence pieces against the library that defines them."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from civicdesk.llm import jobs, pieces
from tests.llm.rows import documents, odd_texts

# Made-up texts of marks, spaces, control characters and composed letters.
STRANGE = ["", " ", "  a", "a  ", "▁", "▁ ▁▁x", "\x00a\x00", "<s> a</s>", "<0x41>", " x y　", "ﬁ ① ½ 가 é"]

# Ids up to this one stand for single bytes; the library tells only where their character starts.
LAST_BYTE = 258


def strange_texts() -> list[str]:
    draw = random.Random(2)
    return STRANGE + ["".join(draw.choice(" ▁aé字\n.bﬁ①　") for _ in range(draw.randrange(30))) for _ in range(300)]


def changed_model(**rules) -> bytes:
    proto = sentencepiece_model_pb2.ModelProto.FromString(jobs.piece_model())
    for name, value in rules.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


def compiled_map(rule: str) -> bytes:
    made = SentencePieceNormalizer(rule_name=rule)
    return sentencepiece_model_pb2.ModelProto.FromString(made.serialized_model_proto()).normalizer_spec.precompiled_charsmap


@pytest.mark.parametrize(
    "rules",
    [{}, {"remove_extra_whitespaces": True}, {"add_dummy_prefix": False}, {"map": "nmt_nfkc"}, {"map": "nfkc_cf", "remove_extra_whitespaces": True}],
)
def test_ids_and_places_match_the_library(rules):
    rules = dict(rules)
    if "map" in rules:
        rules["precompiled_charsmap"] = compiled_map(rules.pop("map"))
    model = changed_model(**rules)
    texts, library = strange_texts(), SentencePieceProcessor(model_proto=model)
    ids, starts, offsets = pieces.PieceEncoder(model).encode(pa.array(texts))
    for text, first, last in zip(texts, offsets, offsets[1:]):
        assert ids[first:last].tolist() == library.encode(text)
        if not rules and min(ids[first:last], default=0) > LAST_BYTE:
            assert starts[first:last].tolist() == [piece.begin for piece in library.encode(text, return_type="proto").pieces]


def test_documents_come_back_from_their_pieces(spark):
    texts = odd_texts() | dict(enumerate(strange_texts(), 100))
    library = SentencePieceProcessor(model_proto=jobs.piece_model())
    found = {row.doc_id: row for row in pieces.encode_texts(documents(spark, texts), jobs.piece_model()).collect()}
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids)
        assert len(found[i].starts) == len(ids) - 2 and found[i].starts == sorted(found[i].starts)
    assert pieces.encode_texts(documents(spark, {}), jobs.piece_model()).count() == 0
