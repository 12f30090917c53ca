"""Chat formatting with offset-aligned loss masks.

Each conversation is rendered in full and tokenized once. A binary search over the token offsets
then finds the tokens in each assistant message. Template markers are special tokens, so no token
crosses a message boundary.
"""

import base64
import hashlib
import os
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain, count, groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tiktoken import Encoding

from staffmart.llm.arrays import counts_to_offsets
from staffmart.llm.chat_template import END, MARKERS, ChatTemplate
from staffmart.operators.joins import lookup_join
from staffmart.operators.ordering import with_running_total
from staffmart.runtime import materialize_as_table

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Standard byte-level BPE pattern. Whitespace runs are capped to avoid overflowing the regex engine.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,4096}(?!\S)|\s+"
)
_BYTES_PER_TURN = 32
_ROWS_PER_BATCH = 64


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    loss_roles: Collection[str] = ("assistant",),
    learn_end_marker: bool = False,
    part_bytes: int = 2**20,
) -> DataFrame:
    """Return ``formatted``, ``token_ids``, ``loss_mask`` and ``turn_spans`` for each ``conv_id``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    The loss mask covers messages from ``loss_roles``, including their end markers if
    ``learn_end_marker`` is set. ``tokenizer_path`` is a BPE ranks file and defaults to the one in
    ``$TOKENIZER_DIR``. ``<|endoftext|>`` and the three markers get the IDs after the highest rank.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken
    by role and text, duplicate rows are kept, and rows with a null ``conv_id`` form one
    conversation. A conversation larger than ``part_bytes`` is split at turn boundaries into rows of
    about that size, ordered by ``part`` and with ``whole`` set to false. Concatenating the parts
    gives the same tokens as the unsplit conversation. Empty input produces empty output.
    """
    ranks_bc = _broadcast_ranks(turns_df.sparkSession, tokenizer_path)
    suffix_len = len(END) if learn_end_marker else 0

    def encode_rows(rows: Iterable[dict]) -> Iterator[dict]:
        tokenizer = _build_tokenizer(ranks_bc.value)
        template = ChatTemplate()
        lengths = np.array(
            [*map(len, tokenizer.decode_tokens_bytes(range(tokenizer.n_vocab)))]
        )
        for row in rows:
            formatted, spans = template.render(
                (turn["role"], turn["text"]) for turn in row["turns"]
            )
            token_ids = tokenizer.encode_to_numpy(
                formatted, allowed_special="all"
            ).astype(np.int32)
            loss_spans = [
                (start, end + suffix_len)
                for role, start, end in spans
                if role in loss_roles
            ]
            yield row | {
                "formatted": formatted,
                "token_ids": token_ids,
                "loss_mask": _build_token_mask(
                    formatted, counts_to_offsets(lengths[token_ids]), loss_spans
                ),
                "turn_spans": spans,
            }

    return _map_rows(
        _group_turns(turns_df, part_bytes),
        encode_rows,
        "part long, whole boolean, formatted string, token_ids array<int>,"
        " loss_mask array<boolean>, turn_spans array<struct<role:string, start:int, end:int>>",
    )


def fingerprint_conversations(
    formatted_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Fingerprint formatted conversations using only their token IDs and loss masks.

    Compare the result with the source's fingerprints to verify that encoding is lossless and the
    mask is correct. ``turns_sha256`` hashes role, newline, text, newline for each of the
    ``n_turns`` turns. ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the
    mask. ``formatted_chars`` is the length of the full decoded text.
    """
    ranks_bc = _broadcast_ranks(formatted_df.sparkSession, tokenizer_path)

    def decode_rows(rows: Iterable[dict]) -> Iterator[dict]:
        tokenizer = _build_tokenizer(ranks_bc.value)
        template = ChatTemplate()
        for row in rows:
            token_ids = row["token_ids"].tolist()
            text = tokenizer.decode(token_ids)
            turns = template.parse(text)
            bounds = np.flatnonzero(
                np.diff(row["loss_mask"], prepend=False, append=False)
            )
            segments = (
                tokenizer.decode(token_ids[start:stop])
                for start, stop in bounds.reshape(-1, 2)
            )
            loss_text = "".join(map(template.unescape, segments))
            yield row | {
                "n_turns": len(turns),
                "turns": "".join(f"{role}\n{content}\n" for role, content in turns),
                "loss_chars": len(loss_text),
                "loss": loss_text,
                "formatted_chars": len(text),
            }

    decoded_df = _map_rows(
        formatted_df.select("conv_id", "part", "whole", "token_ids", "loss_mask"),
        decode_rows,
        "part long, whole boolean, n_turns long, turns string, loss_chars long, loss string,"
        " formatted_chars long",
    )
    # Hash unsplit conversations first, so only split ones shuffle text for incremental hashing.
    hash_exprs = {
        name: when(col("whole"), sha2(name, 256)).otherwise(col(name))
        for name in ("turns", "loss")
    }
    return _map_rows(
        decoded_df.withColumns(hash_exprs)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part"),
        _merge_parts,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )


def _group_turns(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Collect sorted ``turns`` into one row per conversation, or per part of an oversized one."""
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sized_turns_df = turns_df.select(
        "conv_id",
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("turn"),
        (octet_length(role) + octet_length(text) + _BYTES_PER_TURN).alias("bytes"),
    )
    sizes_df = sized_turns_df.groupBy("conv_id").agg(
        (F.sum("bytes") <= part_bytes).alias("whole")
    )
    oversized_df = materialize_as_table(sizes_df.where(~col("whole")))
    if oversized_df.isEmpty():
        parts_df = sized_turns_df.withColumns(
            {"part": lit(0).cast("long"), "whole": lit(True)}
        )
    else:
        flagged_df = lookup_join(sized_turns_df, oversized_df, ["conv_id"]).fillna(
            {"whole": True}
        )
        split_df = with_running_total(
            flagged_df.where(~col("whole")), ["conv_id"], "turn", "bytes"
        )
        parts_df = split_df.unionByName(
            flagged_df.where("whole"), allowMissingColumns=True
        ).withColumn("part", coalesce(floor(col("below") / part_bytes), lit(0)))
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    return parts_df.groupBy("conv_id", "part", "whole").agg(sorted_turns)


def _build_token_mask(
    text: str, offsets: np.ndarray, spans: list[tuple[int, int]]
) -> np.ndarray:
    """Flag tokens that overlap the sorted character spans. Token ``offsets`` are in bytes."""
    char_to_byte = np.flatnonzero(
        np.frombuffer(f"{text} ".encode(), np.uint8) >> 6 != 0b10
    )
    starts, ends = offsets[:-1], offsets[1:]
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        mask[
            ends.searchsorted(char_to_byte[start], "right") : starts.searchsorted(
                char_to_byte[end]
            )
        ] = True
    return mask


def _merge_parts(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hashes = {
            f"{name}_sha256": part[name] if part["whole"] else digest.hexdigest()
            for name, digest in digests.items()
        }
        yield {"conv_id": conv_id} | totals | hashes


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[dict]], Iterator[dict]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform``, which yields ``conv_id`` and the DDL columns."""
    schema = StructType.fromDDL(f"conv_id {dict(df.dtypes)['conv_id']}, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            dict(zip(batch.schema.names, map(_arrow_to_python, values)))
            for batch in batches
            for values in zip(*batch.columns)
        )
        # Skip empty partitions to avoid loading the tokenizer.
        if (first_row := next(rows, None)) is not None:
            results = transform(chain([first_row], rows))
            while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _arrow_to_python(value: pa.Scalar) -> object:
    """Convert an Arrow scalar to Python, returning lists of primitives as NumPy arrays."""
    if pa.types.is_list(value.type) and pa.types.is_primitive(value.type.value_type):
        return np.asarray(value.values)
    return value.as_py()


def _broadcast_ranks(spark: SparkSession, path: str | None) -> Broadcast:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def _build_tokenizer(ranks: dict[bytes, int]) -> Encoding:
    special_tokens = dict(
        zip(("<|endoftext|>", *MARKERS), count(max(ranks.values()) + 1))
    )
    return Encoding(
        "chat",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
