import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from staffmart.llm.shingles import shingle_sets
from staffmart.llm.words import WORD_PATTERN, split_words

TEXTS = st.lists(
    st.none() | st.text("abAé \n\t\x00\u00a0", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_consistently(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        (n, w)
        for n, text in enumerate(texts)
        for w in re.findall(WORD_PATTERN, text or "")
    ]
    actual = [
        words.utf8[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert list(zip(words.owners(), actual)) == expected
    assert (
        len(set(words.hashes()))
        == len(set(actual))
        == len(set(zip(actual, words.hashes())))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hash_count_matches_distinct_shingle_count(texts):
    expected_sets = []
    for text in texts:
        words = re.findall(WORD_PATTERN, (text or "").replace("A", "a"))
        expected_sets.append(
            {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}
        )
    hashes, sizes = shingle_sets(pa.array(texts, pa.string()), 3)
    assert sizes.tolist() == [len(shingles) for shingles in expected_sets]
    assert len(set(hashes)) == len(set().union(*expected_sets))
