"""SentencePiece encoding and decoding, with a streaming Viterbi search as the encoder.

The search makes a single pass over the text and stores a backpointer for each boundary: the last
piece on the best path to it. Piece length is bounded by the longest piece in the vocabulary, so
only paths ending within that many recent boundaries can be extended. Once all of these paths pass
through a common boundary, the token ids before it are final.

In a unigram model, the best path has the highest total score. In a BPE model, scores are merge
priorities, so their sum is meaningless. Instead, a transition is valid only if running BPE on the
characters of two adjacent pieces reproduces those two pieces. Exactly one path is valid, and it
matches the model's own encoding.
"""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from staffmart.llm.arrays import text_slices, to_list_array
from staffmart.llm.columns import with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 2**18
_WORD_CACHE_BYTES = 96 * 2**20
_BYTES_PER_ENTRY = 110


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` for the full ``text``, and ``round_trip``: whether they decode back to it.

    The model defaults to the one in ``$TOKENIZER_DIR`` and is read only on the driver. A null text
    encodes to null and an empty text to an empty list. Special tokens such as ``<s>`` are treated
    as plain text. With a model that has byte fallback and no normalisation, every text round-trips,
    since a literal ``▁`` is encoded as bytes rather than as a space. Every row is returned, and
    existing columns with the output names are overwritten.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path)

    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[chunk] for batch in batches for chunk in text_slices(batch)
        ):
            codec, strings = get_codec(), texts.fill_null("").to_pylist()
            encoded = [codec.encode(text) for text in strings]
            round_trips = [
                codec.decode(ids) == text for ids, text in zip(encoded, strings)
            ]
            id_lists = to_list_array(
                np.concatenate(encoded), np.array([len(ids) for ids in encoded])
            )
            fields = [pc.if_else(texts.is_valid(), id_lists, None), round_trips]
            yield pa.StructArray.from_arrays(fields, ["token_ids", "round_trip"])

    return with_struct_fields(docs, encode.asNondeterministic()("text"))


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, overwriting it if it exists.

    A null list decodes to null, and control ids produce no text. The unknown id, null ids,
    out-of-vocabulary ids and invalid UTF-8 bytes become U+FFFD.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        codec = get_codec()
        texts = [
            codec.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else None
            for ids in id_lists
        ]
        return pa.array(texts, pa.string())

    return encoded.withColumn("decoded", decode("token_ids"))


def _broadcast_codec(
    spark: SparkSession, path: str | None
) -> Callable[[], "PieceCodec"]:
    """Broadcast the model and return a function that lazily builds one codec per worker.

    Workers cache broadcast values between tasks, so the codec and its caches are reused too.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model_broadcast = spark.sparkContext.broadcast({"model": Path(path).read_bytes()})

    def get_codec() -> PieceCodec:
        state = model_broadcast.value
        if "codec" not in state:
            state["codec"] = PieceCodec(
                SentencePieceProcessor(model_proto=state["model"])
            )
        return state["codec"]

    return get_codec


def _piece_bytes(processor: SentencePieceProcessor, id_: int) -> bytes:
    piece = processor.id_to_piece(id_)
    if processor.is_byte(id_):
        return bytes.fromhex(piece[3:5])
    if processor.is_control(id_):
        return b""
    return (
        "�" if processor.is_unknown(id_) else piece.replace(_SPACE_MARK, " ")
    ).encode()


class PieceCodec:
    """Encoder and decoder for one SentencePiece model, with a bounded cache of encoded words."""

    def __init__(self, processor: SentencePieceProcessor):
        self._processor = processor
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
            for id_ in range(len(processor))
            if not any(is_special(id_) for is_special in special_checks)
        }
        self._scores = {
            piece: processor.get_score(id_) for piece, id_ in self._ids.items()
        }
        self._byte_ids = processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        self._longest = max(map(len, self._ids))
        self._matcher = ahocorasick.Automaton()
        for piece in self._ids:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()

        self._merging = _is_bpe(processor)
        self._normalises = processor.normalize(" Aﬁ  \t") != "▁▁Aﬁ▁▁\t"
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARK) else ""
        self._spellings = pa.array(
            [_piece_bytes(processor, id_) for id_ in range(len(processor))]
        )
        self._words = _word_pattern(self._ids)
        self._word_ids: dict[str, bytes] = {}
        self._memory_used = 0
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_bpe_pair, self._scores)
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        if self._normalises:
            text = self._processor.normalize(text).replace(_SPACE_MARK, " ")
        elif text:
            text = f" {text}"
        words = self._words.findall(text)
        for word in set(words).difference(self._word_ids):
            self._word_ids[word] = ids = self._encode_word(word)
            self._memory_used += _BYTES_PER_ENTRY + len(word) + len(ids)
        ids = b"".join(map(self._word_ids.__getitem__, words))
        if self._memory_used > _WORD_CACHE_BYTES:
            self._word_ids, self._memory_used = {}, 0
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._processor.unk_id()
        )
        utf8 = self._spellings.take(valid_ids).buffers()[2].to_pybytes()
        return utf8.decode(errors="replace").removeprefix(self._prefix)

    def _encode_word(self, word: str) -> bytes:
        if word[0] in self._ids:
            ids = chain.from_iterable(self.stream(word))
        elif self._processor.is_byte(self._byte_ids[0]):
            ids = [self._byte_ids[byte] for byte in word.encode()]
        else:
            ids = [self._processor.unk_id()]
        return array("i", ids).tobytes()

    def stream(self, text: str) -> Iterator[list[int]]:
        """Encode a run of in-vocabulary characters, yielding chunks of ids as they become final."""
        backpointers, path_scores = {0: ""}, {0: 0.0}
        committed = 0
        furthest_end = 0
        next_check = 2 * self._longest
        is_bpe = self._merging
        is_valid_pair = self._may_follow
        for index, piece in self._matcher.iter(text):
            end = index + 1
            if end > next_check:
                stable_end = _last_common_boundary(
                    backpointers, range(end - self._longest, end)
                )
                yield self._trace(backpointers, committed, stable_end)
                for boundary in range(committed, stable_end):
                    del backpointers[boundary]
                    path_scores.pop(boundary, None)
                committed = stable_end
                next_check = end + max(self._longest, (end - stable_end) // 2)
            start = end - len(piece)
            if is_bpe:
                if end > furthest_end and is_valid_pair(backpointers[start], piece):
                    backpointers[end], furthest_end = piece, end
            elif (score := path_scores[start] + self._scores[piece]) > path_scores.get(
                end, -inf
            ):
                backpointers[end], path_scores[end] = piece, score
        yield self._trace(backpointers, committed, len(text))

    def _trace(self, backpointers: dict[int, str], start: int, end: int) -> list[int]:
        ids = []
        while end > start:
            ids.append(self._ids[backpointers[end]])
            end -= len(backpointers[end])
        return ids[::-1]


def _is_valid_bpe_pair(priorities: dict[str, float], left: str, right: str) -> bool:
    """Check whether BPE merges (by priority, leftmost first) reproduce these two pieces."""
    symbols = list(left + right)
    while merge_scores := [priorities.get(a + b, -inf) for a, b in pairwise(symbols)]:
        if (best := max(merge_scores)) == -inf:
            break
        index = merge_scores.index(best)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols == ([left, right] if left else [right])


def _word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Build a pre-tokenisation regex that splits text at boundaries no piece can span.

    All Viterbi paths converge at these boundaries. Characters that occur in the same piece belong
    to one character class, which typically separates scripts and punctuation. A word is a run of
    one class with its leading spaces, or a run of out-of-vocabulary characters.
    """
    classes, alphabet = [], set()
    for piece in pieces:
        if len(piece) == 1:
            alphabet.add(piece)
        elif len(body := piece.lstrip(" ")) > 1 and not any(
            c.issuperset(body) for c in classes
        ):
            disjoint = [c for c in classes if c.isdisjoint(body)]
            classes = [
                set(body).union(*(c for c in classes if c not in disjoint)),
                *disjoint,
            ]
    if any(" " in c for c in classes):
        classes = [alphabet]

    def escape_chars(characters: set[str]) -> str:
        return "".join(map(re.escape, sorted(characters & alphabet)))

    run_patterns = "".join(
        f"[{escape_chars(c)}]+|" for c in sorted(classes, key=min) if c & alphabet
    )
    return re.compile(
        f" *(?:{run_patterns}[{escape_chars(alphabet)}])|[^{escape_chars(alphabet)}]+"
    )


def _last_common_boundary(backpointers: dict[int, str], ends: range) -> int:
    """Return the last boundary shared by the best paths to every position in ``ends``."""
    frontier = set(ends)
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(backpointers[latest]))
    return frontier.pop()


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Check whether the model is BPE.

    The processor does not expose the model type, but only unigram models support n-best encoding.
    """
    try:
        return not processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
