import random
import struct
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from staffmart.llm import queries
from staffmart.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_pieces, encode_pieces
from tests.llm.support import (
    EDGE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    tokenizer_file,
)

FRAGMENTS = [
    "a",
    "the",
    "ing",
    " ",
    "    ",
    "\n",
    "-",
    "=====",
    "1",
    "é",
    "語",
    "🙂",
    "<s>",
    "]^\\",
]


@cache
def bpe_model() -> tuple[SentencePieceProcessor, PieceCodec]:
    processor = SentencePieceProcessor(model_file=tokenizer_file(DEFAULT_MODEL))
    return processor, PieceCodec(processor)


@cache
def unigram_model() -> tuple[SentencePieceProcessor, PieceCodec]:
    """Build a synthetic unigram model with random scores, encoded in protobuf wire format."""
    rng, proto = random.Random(0), b""
    for piece in [
        "<unk>",
        "▁",
        "a",
        "b",
        "c",
        "▁a",
        "ab",
        "ba",
        "bc",
        "aba",
        "cab",
        "▁bca",
        "ccc",
    ]:
        piece_type = 2 if piece == "<unk>" else 1
        entry = bytes([0x0A, len(piece.encode())]) + piece.encode()
        entry += struct.pack("<BfBB", 0x15, -rng.uniform(1, 6), 0x18, piece_type)
        proto += bytes([0x0A, len(entry)]) + entry
    processor = SentencePieceProcessor(model_proto=proto)
    return processor, PieceCodec(processor)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join) | st.text())
def test_bpe_token_ids_match_sentencepiece(text):
    processor, codec = bpe_model()
    text = text.replace("▁", " ")
    assert codec.encode(text).tolist() == processor.encode(text)


@settings(deadline=None, database=None)
@given(st.text("aabbcc x", max_size=120))
def test_unigram_segmentation_score_matches_sentencepiece(text):
    processor, codec = unigram_model()
    actual = codec.encode(text).tolist()
    expected = processor.encode(text)
    assert processor.decode(actual) == processor.decode(expected)
    actual_score, expected_score = (
        sum(map(processor.get_score, ids)) for ids in (actual, expected)
    )
    assert actual_score == pytest.approx(expected_score)


@pytest.mark.parametrize(
    "run", ["a" * 5000, "=" * 5000, generate_text(700, 0).replace(" ", "")], ids=len
)
def test_streams_long_text_without_spaces_in_small_chunks(run):
    processor, codec = bpe_model()
    chunks = list(codec.stream(f" {run}"))
    assert sum(chunks, []) == processor.encode(run)
    assert max(map(len, chunks)) <= 32


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_TEXTS,
        *EDGE_TEXTS,
        " ▁ a▁b ",
        "</s>",
        "\ufffd",
        generate_text(30_000, 0),
        "x" * 50_000,
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {"token_ids": lit("mine"), "decoded": lit(1)}
    )
    actual = collect_by_id(decode_pieces(encode_pieces(docs_df)))
    assert [actual[doc_id].decoded for doc_id in range(len(texts))] == texts
    assert all(row.round_trip for row in actual.values())
    assert (actual[0].token_ids, actual[1].token_ids) == (None, [])
    assert decode_pieces(encode_pieces(make_documents_df(spark, []))).isEmpty()


def test_invalid_token_ids_decode_to_replacement_character(spark):
    encoded_df = spark.sql("SELECT array(1, 0, NULL, -5, 99999, 258, 2) AS token_ids")
    assert decode_pieces(encoded_df).first().decoded == "\ufffd" * 5


def test_sample_token_ids_match_sentencepiece(spark, sample_dir):
    actual = collect_by_id(queries.sentencepiece_round_trip(spark, sample_dir))
    for doc in read_sample_rows(sample_dir, "documents"):
        ids = bpe_model()[0].encode(doc["text"])
        assert tuple(actual[doc["doc_id"]]) == (doc["doc_id"], ids, len(ids), True)
