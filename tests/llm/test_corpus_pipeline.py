from collections import Counter

import pytest
from pyspark.sql.functions import lit, nullif

import corpus_pipeline
from staffmart.runtime import materialize_as_table
from tests.llm.support import read_sample_rows, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_transforms_documents_and_preserves_schema(spark, data_root):
    sample = read_sample_rows(str(data_root / "sf0.001"), "documents")
    words = " ".join(doc["text"] for doc in sample if doc["lang"] == "de").split()
    vocab = list(dict.fromkeys(words))[::-1]
    original = " ".join(vocab[:300])
    other = " ".join(vocab[300:500])
    # Synthetic cases: no letters, an unknown script, duplicates, a copied passage and a long
    # repetitive document.
    synthetic_texts = {
        1000: None,
        1001: "",
        1002: "123 456",
        1003: "日本語のテキスト",
        1004: original,
        1005: original.replace(" ", "  "),
        1006: f"{original} und",
        1007: f"{other} {' '.join(vocab[100:180])}",
        1008: " ".join(vocab[500:600] * 2000),
        None: " ".join(vocab[600:700]),
    }
    rows = [tuple(doc.values()) for doc in sample]
    rows += [(id_, text, None, None, None) for id_, text in synthetic_texts.items()] * 2
    extra_cols = dict.fromkeys(
        ("score", "row", "kept", "removed_spans", "copies"), lit("mine")
    )
    docs_df = table(spark, rows, SCHEMA).withColumns(extra_cols)

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    lang_filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    assert {row[0] for row in rows} - {row.doc_id for row in lang_filtered} == {
        1000,
        1001,
        1002,
        1003,
    }
    assert sorted(row.doc_id for row in deduplicated if (row.doc_id or 0) > 1000) == [
        1004,
        1007,
        1008,
    ]
    trimmed = {row.doc_id: row for row in trimmed}
    assert trimmed[1004].text == original and trimmed[1004].lang == "de"
    assert (
        trimmed[1007].text.startswith(other) and len(trimmed[1007].text.split()) <= 220
    )
    assert trimmed[1008].n_chars == len(trimmed[1008].text) < 2000
    copy_counts = Counter(row.doc_id for row in mixed)
    assert set(copy_counts) < set(trimmed) and max(copy_counts.values()) in (2, 3)
    assert all(
        row == trimmed[row.doc_id] and row.score == row.copies == "mine"
        for row in mixed
    )
    assert (
        Counter(row.doc_id for row in encoded if row.round_trip and row.n_tokens)
        == copy_counts
    )


@pytest.mark.parametrize("unlearned", ["en", "fr"])
def test_drops_latin_script_language_without_profile(spark, sample_dir, unlearned):
    sample = read_sample_rows(sample_dir, "documents")
    unknown_lang_ids = {doc["doc_id"] for doc in sample if doc["lang"] == unlearned}
    docs_df = table(spark, (tuple(doc.values()) for doc in sample), SCHEMA)
    docs_df = docs_df.withColumn("lang", nullif("lang", lit(unlearned)))
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs_df, "").collect()
    }
    assert (
        retained_ids - unknown_lang_ids
        == {doc["doc_id"] for doc in sample} - unknown_lang_ids
    )
    # Scores overlap: a few unknown-language texts score as high as the lowest known-language ones.
    assert len(retained_ids & unknown_lang_ids) < len(unknown_lang_ids) / 10


def test_empty_input_returns_no_tokens(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
    assert result_df.isEmpty()
