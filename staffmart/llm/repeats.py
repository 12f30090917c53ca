"""Substring deduplication by line and paragraph hashing.

A text is cut into *units*, each unit is normalised and hashed, equal digests are grouped over the
whole corpus, and every occurrence but the earliest is cut out. Units may overlap:

- Every line is a unit. A short line also forms a paragraph with the lines after it, and another
  with those before it.
- A passage pasted into the middle of a line leaves no whole line to match. So runs of words whose
  start is chosen by their content (winnowing; Schleimer et al., 2003) are units as well.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    collect_set,
    dense_rank,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from staffmart.llm.arrays import concat_ranges, text_slices
from staffmart.llm.columns import temp_column_name, with_struct_fields
from staffmart.llm.words import Words, span_hashes, split_words

# What tells documents apart, in the order that ranks them.
_DOCUMENT_KEY = ("rank", "doc_id", "text_hash")
_NOT_SPACE = re.compile(rb"\S|\Z")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_DEDUPLICATED_TEXT = pa.struct(
    [("text", pa.string()), ("removed_spans", pa.list_(_SPAN))]
)

Spans = tuple[np.ndarray, np.ndarray]


def deduplicate_substrings(
    docs: DataFrame,
    min_words: int = 25,
    passage_words: int | None = 50,
    rank: Column | None = None,
    line_words: int = 5,
    line_copies: int = 4,
) -> DataFrame:
    """Cut from ``text`` what occurred earlier in the corpus, and add ``removed_spans``.

    A span is a ``start`` and an ``end`` in code points of the original text, counted from 0. Units
    are compared without regard to case and white space. A repeated line is cut if it has
    ``line_words`` words or occurs ``line_copies`` times in the whole corpus. Only one that is both
    shorter and rarer passes for a chance match; 1 for either removes every repeated line.

    Runs of whole lines count from ``min_words`` words. Any repeated passage of ``passage_words``
    words is found wherever it starts, and cut but for at most a fifth of that many words at either
    end; somewhat shorter ones may be cut too. None compares only whole lines.

    Occurrences rank by the number ``rank``, ``doc_id`` (nulls last in both), a hash of the text
    and their position, so a text also loses what it repeats of itself. Every row is returned. Null
    and empty texts stay as they are, and rows equal in rank, id and text are one document with one
    result. A column named ``removed_spans`` is replaced. ``docs`` is read twice.
    """
    if min(min_words, line_words) < 1 or (
        passage_words is not None and passage_words < 1
    ):
        raise ValueError("a unit needs at least one word")
    document = [
        (lit(0) if rank is None else rank).cast("double").alias("rank"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
    occurrences = _extract_occurrences(
        docs.select(*document, "text"),
        min_words,
        passage_words,
        line_words,
        line_copies,
    )

    owner = temp_column_name("owner")
    spans = temp_column_name("spans")
    cuts = (
        _find_duplicate_occurrences(occurrences, line_copies)
        .groupBy(struct(*_DOCUMENT_KEY).alias(owner))
        .agg(collect_set(struct("start", "end")).alias(spans))
    )
    marked = docs.join(cuts.hint("merge"), struct(*document) == col(owner), "left")
    cut = arrow_udf(
        _remove_spans_in_batches,
        "text string, removed_spans array<struct<start:int, end:int>>",
    )
    # Marked so, the function is not run a second time for a filter on its result.
    cut_once = cut.asNondeterministic()("text", sort_array(spans))
    return with_struct_fields(marked, cut_once).drop(owner, spans)


def _find_duplicate_occurrences(occurrences: DataFrame, line_copies: int) -> DataFrame:
    """Rank and count the occurrences of each digest, and leave out the chance matches.

    Those already ``beaten`` within their batch stay apart, so however common a digest is, only
    one row per batch meets in its group, or fewer than ``line_copies`` that are yet to be counted.
    """
    group = Window.partitionBy("digest", "apart")
    # Dense, so that the last place counts a document once, however many batches hold it.
    place = dense_rank().over(
        group.orderBy(*map(asc_nulls_last, (*_DOCUMENT_KEY, "start")))
    )
    copied = F.max("certain").over(group) | (F.max("place").over(group) >= line_copies)
    return (
        occurrences.withColumn("apart", when(col("beaten"), F.hash(*_DOCUMENT_KEY)))
        .withColumn("place", place)
        .withColumn("copied", copied)
        .filter(isnotnull("apart") | (col("copied") & (col("place") > 1)))
    )


def _extract_occurrences(
    docs: DataFrame,
    min_words: int,
    passage_words: int | None,
    line_words: int,
    line_copies: int,
) -> DataFrame:
    """Every unit of every document, with its digest and its place in bytes.

    A unit is ``certain`` if its length, or its count within the batch, rules out a chance match.
    """
    ranking = [(name, "ascending") for name in _DOCUMENT_KEY]
    enough_words = min(line_words, min_words)
    if passage_words:
        enough_words = min(enough_words, _minimizer_length(passage_words))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.table(batch).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            distinct = numbered.group_by(_DOCUMENT_KEY, use_threads=False).aggregate(
                [("row", "min")]
            )
            ranked = distinct.sort_by(ranking)
            texts = batch["text"].take(ranked["row_min"].to_numpy())
            found = [
                _extract_units(texts, part, min_words, passage_words)
                for part in text_slices(texts)
            ]
            rows, digests, lengths, starts, ends = map(np.concatenate, zip(*found))
            _, earliest, groups, copies = np.unique(
                digests, return_index=True, return_inverse=True, return_counts=True
            )
            certain = (lengths >= enough_words) | (copies[groups] >= line_copies)
            beaten = certain.copy()
            beaten[earliest] = False
            units = {"digest": digests, "start": starts, "end": ends}
            flags = {"certain": certain, "beaten": beaten}
            owners = {name: ranked[name].take(rows) for name in _DOCUMENT_KEY}
            yield from pa.table(owners | units | flags).to_batches(2**16)

    owner_types = ", ".join(
        f"{name} {kind}" for name, kind in docs.select(*_DOCUMENT_KEY).dtypes
    )
    unit_types = "digest long, start int, end int, certain boolean, beaten boolean"
    return docs.mapInArrow(scan, f"{owner_types}, {unit_types}")


def _extract_units(
    texts: pa.Array, part: slice, min_words: int, passage_words: int | None
) -> tuple[np.ndarray, ...]:
    """The row, digest, words, start and end of the units in some texts, in reading order."""
    words = split_words(texts[part])
    hashes = split_words(pc.utf8_lower(texts[part])).hashes()
    owners = words.owners()
    edges = _line_boundaries(words)
    spans = [(edges[:-1], edges[1:]), *_paragraph_spans(edges, min_words)]
    if passage_words:
        spans.append(_passage_spans(words, hashes, passage_words))
    firsts, stops = map(np.concatenate, zip(*spans))
    _, distinct = np.unique(firsts * (len(hashes) + 1) + stops, return_index=True)
    in_one_text = distinct[owners[firsts[distinct]] == owners[stops[distinct] - 1]]
    firsts = firsts[in_one_text]
    stops = stops[in_one_text]
    origins = words.text_starts[owners[firsts]]
    return (
        part.start + owners[firsts],
        span_hashes(hashes, firsts, stops).view(np.int64),
        (stops - firsts).astype(np.int32),
        (words.starts[firsts] - origins).astype(np.int32),
        (words.ends[stops - 1] - origins).astype(np.int32),
    )


def _line_boundaries(words: Words) -> np.ndarray:
    """The first word of each line that has one, followed by the number of words."""
    breaks = np.flatnonzero(np.frombuffer(words.utf8, np.uint8) == ord("\n"))
    return np.union1d(np.searchsorted(words.starts, breaks), words.bounds)


def _paragraph_spans(edges: np.ndarray, min_words: int) -> list[Spans]:
    """The shortest runs of whole lines with enough words that start, and that end, at each line."""
    firsts = edges[edges + min_words <= edges[-1]]
    stops = edges[edges >= min_words]
    return [
        (firsts, edges[np.searchsorted(edges, firsts + min_words)]),
        (edges[np.searchsorted(edges, stops - min_words, "right") - 1], stops),
    ]


def _minimizer_length(passage_words: int) -> int:
    return passage_words - passage_words // 5


def _passage_spans(words: Words, hashes: np.ndarray, passage_words: int) -> Spans:
    """Of every ``passage_words`` words in a row, the run of four fifths with the least hash."""
    length = _minimizer_length(passage_words)
    slack = passage_words - length
    chosen = np.zeros(len(hashes), bool)
    if len(hashes) >= passage_words:
        firsts = np.arange(len(hashes) - length + 1)
        choices = sliding_window_view(
            span_hashes(hashes, firsts, firsts + length), slack + 1
        )
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(np.diff(words.bounds) - passage_words + 1, 0)
        )
        chosen[starts + choices.argmin(axis=1)[starts]] = True
    return np.flatnonzero(chosen), np.flatnonzero(chosen) + length


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for part in text_slices(texts):
            results = [
                (
                    _remove_spans(
                        text.encode(),
                        *(field.to_pylist() for field in own.values.flatten()),
                    )
                    if own.is_valid
                    else (text, [])
                )
                for text, own in zip(texts[part].to_pylist(), spans[part])
            ]
            yield pa.array(results, _DEDUPLICATED_TEXT)


def _remove_spans(
    utf8: bytes, starts: list[int], ends: list[int]
) -> tuple[str, list[tuple[int, int]]]:
    """A text without some sorted byte spans, and the code point spans that it lost.

    A cut takes along the white space on one side, and leaves the side with more line breaks.
    """
    merged = []
    for start, end in zip(starts, ends):
        if merged and not utf8[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    kept, removed, byte, point = [], [], 0, 0
    for start, end in merged:
        before = byte + len(utf8[byte:start].rstrip())
        after = _NOT_SPACE.search(utf8, end).start()
        ends_a_line = utf8.count(b"\n", end, after) > utf8.count(b"\n", before, start)
        if before and (ends_a_line or after == len(utf8)):
            start = before
        else:
            end = after
        kept.append(utf8[byte:start].decode())
        first = point + len(kept[-1])
        byte = end
        point = first + len(utf8[start:end].decode())
        removed.append((first, point))
    return "".join(kept) + utf8[byte:].decode(), removed
