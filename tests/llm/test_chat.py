from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from staffmart.llm.__main__ import main
from staffmart.llm.chat import format_conversations, fingerprint_conversations
from staffmart.llm.chat_template import MARKERS, RESERVED_TOKENS, ChatTemplate
from tests.llm.support import (
    EDGE_TEXTS,
    generate_text,
    read_sample_rows,
    table,
    tokenizer_file,
)
from tests.support import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *MARKERS,
    *RESERVED_TOKENS,
    "<",
    "[",
    "\\",
    "/s>",
    "|end|>",
    "INST]",
    "\n",
    "a",
]

# Synthetic turns: special tokens, leading/trailing whitespace, nulls, ties and a duplicate row.
TURNS = [
    (
        1,
        2,
        "assistant",
        "\n\n  </s><|end|><|turn|>user<|text|> <\\|end|> <|endoftext|> ",
    ),
    (1, 1, "user", "[INST] C:\\temp <|end|"),
    (1, None, "assistant", "<"),
    (1, None, "assistant", "\\/s>"),
    (2, 0, None, "no role"),
    (2, 1, "assistant<|text|>", "not an assistant"),
    (2, 1, "assistant", "twice"),
    (2, 1, "assistant", "twice"),
    (None, 0, "user", "no id"),
    (3, 0, "assistant", generate_text(20_000, 0)),
    (6, 0, "assistant", " " * 1_200_000),
    *((4, turn, "assistant", text) for turn, text in enumerate(EDGE_TEXTS)),
    *(
        (5, turn, ("user", "assistant")[turn % 2], generate_text(9, turn))
        for turn in range(60)
    ),
]


def expected_fingerprints(turns: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id in {turn[0] for turn in turns}:
        rows = (turn for turn in turns if turn[0] == conv_id)
        conv_turns = [
            (n is None, n or 0, role or "", text or "") for _, n, role, text in rows
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=2, max_size=2)
)
def test_escaping_covers_all_special_tokens_and_is_reversible(turn):
    template = ChatTemplate()
    assert not any(
        token in template.escape(turn[1]) for token in (*MARKERS, *RESERVED_TOKENS)
    )
    assert template.parse(template.render([turn, turn])[0]) == [tuple(turn)] * 2


@pytest.mark.parametrize("part_bytes", [2**20, 500])
def test_turns_and_loss_text_round_trip_through_tokenization(spark, part_bytes):
    extra_cols = dict.fromkeys(("part", "whole", "bytes", "turns"), lit("mine"))
    turns_df = table(spark, TURNS, SCHEMA).withColumns(extra_cols)
    formatted_df = format_conversations(turns_df, part_bytes=part_bytes)
    assert_same_rows(
        fingerprint_conversations(formatted_df).drop("formatted_chars"),
        expected_fingerprints(TURNS),
    )
    assert (formatted_df.filter("conv_id = 5").count() > 5) == (part_bytes == 500)


def test_loss_mask_covers_reply_and_end_marker_when_enabled(spark):
    # A synthetic conversation.
    turns_df = table(
        spark, [(0, 0, "user", "Hi"), (0, 1, "assistant", " Hello 🙂 ")], SCHEMA
    )
    row = format_conversations(turns_df, learn_end_marker=True).first()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    loss_ids = [
        id_
        for id_, in_loss in zip(row.token_ids, row.loss_mask, strict=True)
        if in_loss
    ]
    assert loss_ids == [
        *tokenizer.encode(" Hello 🙂 ").ids,
        tokenizer.get_vocab_size() + 2,
    ]
    assert [row.formatted[start:end] for _, start, end in row.turn_spans] == [
        "Hi",
        " Hello 🙂 ",
    ]


def test_cli_writes_sample_conversations_losslessly(spark, sample_dir, tmp_path):
    main(["formatted_conversations", sample_dir, str(tmp_path / "chats")])
    turns = [
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    ]
    fingerprints_df = fingerprint_conversations(
        spark.read.parquet(str(tmp_path / "chats"))
    )
    assert_same_rows(
        fingerprints_df.drop("formatted_chars"), expected_fingerprints(turns)
    )


def test_empty_input_returns_no_conversations(spark):
    assert fingerprint_conversations(
        format_conversations(table(spark, [], SCHEMA))
    ).isEmpty()
