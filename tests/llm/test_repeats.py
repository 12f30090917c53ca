from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from staffmart.llm import queries
from staffmart.llm.repeats import deduplicate_substrings
from tests.llm.support import (
    EDGE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    table,
)


def remove_spans(text: str, spans) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def find_duplicate_line_spans(docs: list[dict]) -> dict[int, list[tuple[int, int]]]:
    """Return each document's duplicate line spans using a sequential scan.

    Excludes first occurrences and short, infrequent lines that may match by coincidence.
    """
    lines = []
    for doc in sorted(docs, key=lambda doc: doc["doc_id"]):
        offset = 0
        for line in doc["text"].split("\n"):
            if line_key := tuple(line.lower().split()):
                span = (
                    offset + len(line) - len(line.lstrip()),
                    offset + len(line.rstrip()),
                )
                lines.append((line_key, doc["doc_id"], span))
            offset += len(line) + 1
    counts = Counter(line_key for line_key, _, _ in lines)
    seen = set()
    duplicate_spans = {doc["doc_id"]: [] for doc in docs}
    for line_key, doc_id, span in lines:
        if line_key in seen and (len(line_key) >= 5 or counts[line_key] >= 4):
            duplicate_spans[doc_id].append(span)
        seen.add(line_key)
    return duplicate_spans


def test_line_hashing_matches_sequential_scan(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    lines = [generate_text(1 + seed % 4, seed) for seed in range(40)]
    texts = [
        [lines[doc_id * step % 40] for step in (1, 7, 11, 20)] for doc_id in range(30)
    ]
    texts[5] = [line.upper().replace(" ", " \t") for line in texts[5]]
    actual = collect_by_id(
        deduplicate_substrings(
            make_documents_df(spark, map("\n".join, texts)), 1, passage_words=None
        )
    )
    seen = set()
    for doc_id, doc_lines in enumerate(texts):
        expected_lines = []
        for line in doc_lines:
            if (line_key := tuple(line.lower().split())) not in seen:
                seen.add(line_key)
                expected_lines.append(line)
        assert actual[doc_id].text == "\n".join(expected_lines)
        assert (
            remove_spans("\n".join(doc_lines), actual[doc_id].removed_spans)
            == actual[doc_id].text
        )


def test_removes_duplicate_passages_and_paragraphs_but_keeps_short_matches(spark):
    passage = generate_text(55, 0)
    paragraph = "\n".join(generate_text(4, seed) for seed in range(100, 108))
    texts = [
        f"Contents\n{generate_text(30, 1)} {passage} {generate_text(9, 2)}\n{paragraph}",
        f"Contents\n{generate_text(17, 3)} {passage} {generate_text(40, 4)}",
        f"{generate_text(30, 5)}\n{paragraph}\n{generate_text(30, 6)}",
        f"Contents\n{generate_text(200_000, 7)} {passage}",
    ]
    actual = collect_by_id(deduplicate_substrings(make_documents_df(spark, texts)))
    assert actual[0].text == texts[0]
    assert actual[2].text == f"{generate_text(30, 5)}\n{generate_text(30, 6)}"
    for doc_id in (1, 3):
        removed_words = set(texts[doc_id].split()) - set(actual[doc_id].text.split())
        assert set(passage.split()[10:-10]) <= removed_words <= set(passage.split())


@pytest.mark.parametrize("batch_rows", [1, 5, 1000])
def test_removes_boilerplate_between_unique_lines(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    coincidental_line = generate_text(4, 100)
    line_counts = {
        generate_text(5, 101): 2,
        generate_text(2, 102): 4,
        generate_text(1, 103): 20,
        coincidental_line: 3,
    }
    rows, expected = [], {}
    for doc_id in range(20):
        lines = [generate_text(6, doc_id)]
        for position, (line, count) in enumerate(line_counts.items(), 1):
            lines += [line, generate_text(6, 1000 * position + doc_id)] * (
                doc_id < count
            )
        rows.append((doc_id, "\n".join(lines), 0))
        expected_lines = [
            line
            for line in lines
            if not doc_id or line == coincidental_line or line not in line_counts
        ]
        expected[doc_id] = "\n".join(expected_lines)
    # Identical rows count as one document, so the coincidental match stays below the frequency
    # threshold.
    docs_df = table(spark, rows * 2, "doc_id long, text string, n_chars long")
    for result_df in (
        deduplicate_substrings(docs_df),
        corpus_pipeline.cut_repeated_passages(spark, docs_df, ""),
    ):
        actual = [(row.doc_id, row.text) for row in result_df.collect()]
        assert sorted(actual) == sorted([*expected.items()] * 2)


def test_removes_all_sample_duplicate_lines_found_by_sequential_scan(spark, sample_dir):
    actual = collect_by_id(queries.substring_dedup(spark, sample_dir))
    duplicate_spans = find_duplicate_line_spans(
        read_sample_rows(sample_dir, "documents")
    )
    assert any(duplicate_spans.values())
    for doc_id, line_spans in duplicate_spans.items():
        for line_start, line_end in line_spans:
            assert any(
                start <= line_start and line_end <= end
                for start, end in actual[doc_id].removed_spans
            )


def test_handles_custom_rank_edge_case_rows_and_column_name_collisions(spark):
    shared_text = generate_text(30, 0)
    rows = [
        (9, shared_text, 1),
        (9, shared_text, 1),
        (1, shared_text, 2),
        (2, shared_text, None),
        (None, shared_text, 1),
    ]
    rows += [(20 + i, text, 0) for i, text in enumerate(EDGE_TEXTS * 2)]
    extra_cols = dict.fromkeys(
        ("digest", "text_hash", "start", "removed_spans", "a.b"), lit("mine")
    )
    docs_df = table(spark, rows, "doc_id long, text string, rank int").withColumns(
        extra_cols
    )
    result_df = deduplicate_substrings(docs_df, rank=col("rank"))
    assert result_df.columns == docs_df.columns
    actual = result_df.collect()
    expected = [(id_, "" if id_ in (1, 2, None) else text) for id_, text, _ in rows]
    assert sorted(((row.doc_id, row.text) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert {(row.digest, row.start, row["a.b"]) for row in actual} == {("mine",) * 3}
    assert deduplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_removes_long_duplicate_passages_from_sample(spark, sample_dir):
    actual = collect_by_id(queries.substring_dedup(spark, sample_dir))
    duplicate_spans = find_duplicate_line_spans(
        read_sample_rows(sample_dir, "documents")
    )
    seen_by_width = {25: set(), 50: set()}
    for doc in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
    ):
        row = actual[doc["doc_id"]]
        words = doc["text"].lower().split()
        assert remove_spans(doc["text"], row.removed_spans) == row.text
        assert row.removed_chars == len(doc["text"]) - len(row.text)
        duplicate_ngrams = {width: [] for width in seen_by_width}
        for width, seen in seen_by_width.items():
            for start in range(len(words) - width + 1):
                ngram = " ".join(words[start : start + width])
                duplicate_ngrams[width] += [ngram] * (ngram in seen)
                seen.add(ngram)
        assert row.removed_spans or not duplicate_ngrams[50]
        if not duplicate_ngrams[25]:
            line_spans = duplicate_spans[doc["doc_id"]]
            assert bool(row.removed_spans) == bool(line_spans)
            assert row.text.split() == remove_spans(doc["text"], line_spans).split()
