from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from routelens.llm.spans import SPANS_TYPE, merge_spans
from routelens.llm.words import WHITESPACE_TABLE, hash_words, iter_chunk_bounds
from routelens.plans.parameters import create_parameter_df
from tests.llm.brute_force import split_words


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aaaab\0é \n\x0b\x1c\xa0", max_size=60), min_size=1)
)
def test_hashes_match_iff_words_are_equal(texts):
    hashes, counts = hash_words(
        pa.array(["sliced away", *texts], pa.string())[1:], WHITESPACE_TABLE
    )
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_long_word_hashes_depend_on_block_order():
    hashes, _ = hash_words(
        pa.array(["0" * 8 + "a" * 8 + "b" * 8 + " " + "0" * 8 + "b" * 8 + "a" * 8]),
        WHITESPACE_TABLE,
    )
    assert hashes[0] != hashes[1]


def test_chunks_cover_all_texts_without_splitting_them():
    assert list(
        iter_chunk_bounds(pa.array(["x", None, "y" * 3_000_000, "z" * 3_000_000]))
    ) == [(0, 2), (2, 3), (3, 4)]


def test_merges_overlapping_and_adjacent_spans(spark):
    spans_df = create_parameter_df(
        spark,
        [([(7, 9), (0, 5), (1, 2), (5, 6), (8, 9)],), ([],), (None,)],
        f"spans {SPANS_TYPE}",
    )
    merged = [
        list(map(tuple, row[0]))
        for row in spans_df.select(merge_spans(col("spans"))).collect()
    ]
    assert merged == [[(0, 6), (7, 9)], [], []]
