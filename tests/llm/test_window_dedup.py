"""Tests for word-window deduplication and its count-min sketch prefilter against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm import count_min
from epipanel.llm.arrays import to_list_array, lengths_to_offsets
from epipanel.llm.corpus import select_texts_by_id
from epipanel.llm.count_min import Keys, Sketch
from epipanel.llm.window_dedup import remove_repeated_windows
from epipanel.llm.words import WHITE_SPACE, make_translation_table, split_words
from tests.llm.support import (
    index_documents_by_id,
    find_duplicate_positions,
    documents,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
    words_of,
)


def corpus():
    rng = random.Random(9)
    passage = generate_text(rng, 60)
    full_doc = generate_text(rng, 200)
    at_threshold = generate_text(rng, 35)
    below_threshold = generate_text(rng, 34)
    texts = [
        f"{generate_text(rng, 30)} {passage}\n{generate_text(rng, 30)}"
        for _ in range(40)
    ]
    texts += [
        full_doc,
        full_doc,
        replace_random_words(rng, full_doc, 2),
        full_doc.replace(" ", " \t\r\n"),
        full_doc.upper(),
    ]
    texts += [
        at_threshold,
        f"a {at_threshold}",
        f"b {below_threshold} c",
        f"d {below_threshold} e",
    ]
    # These two halves would match the passage if windows could span document boundaries.
    texts += [" ".join(passage.split()[:30]), " ".join(passage.split()[30:])]
    return [*enumerate(texts), *generate_edge_case_rows(rng, 1000)]


@pytest.mark.parametrize(
    ("window", "keep_first", "sketch"),
    [
        (35, False, Sketch()),
        (35, True, Sketch(depth=3, min_block_bytes=20_000)),
        (1, False, Sketch(depth=1, width_per_byte=0.0001)),
    ],
    ids=["every copy", "first copy stays, many shards", "full sketch"],
)
def test_deduplication_matches_brute_force(spark, window, keep_first, sketch):
    doc_words = {
        doc_id: tuple(words_of(text))
        for doc_id, text in index_documents_by_id(corpus()).items()
    }
    duplicate_positions = find_duplicate_positions(doc_words, window, keep_first)
    docs_df = documents(spark, corpus())
    rows = remove_repeated_windows(
        docs_df, window, keep_first=keep_first, sketch=sketch
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(doc_words)
    for doc_id, text, n_words, n_removed in rows:
        retained = [
            word
            for pos, word in enumerate(doc_words[doc_id])
            if pos not in duplicate_positions[doc_id]
        ]
        assert (n_words, n_removed) == (
            len(doc_words[doc_id]),
            len(duplicate_positions[doc_id]),
        )
        assert words_of(text) == retained


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, " a\tb\n1 2 3  c\n"), (2, "1\n2\n3")]
    deduped_df = remove_repeated_windows(documents(spark, rows), 3)
    assert sorted(map(tuple, deduped_df.collect())) == [
        (1, " a\tb\nc\n", 6, 3),
        (2, "", 3, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_input_or_null_text(spark, rows):
    deduped_rows = remove_repeated_windows(documents(spark, rows)).collect()
    assert list(map(tuple, deduped_rows)) == [(doc_id, "", 0, 0) for doc_id, _ in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.sampled_from([127, 128, 16383, 16384]))
    )
)
def test_varint_encoding_round_trips(chunks):
    values = np.array(sum(chunks, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, chunks)))
    decoded = count_min._decode_varints(
        pa.chunked_array([count_min._encode_varints(values, offsets)])
    )
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


def test_sketch_never_underestimates_and_rarely_overestimates(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot " + generate_text(rng, 100, vocabulary=50_000))
        for doc_id in range(200)
    ]
    translation_table = make_translation_table(WHITE_SPACE, lower_case=False)

    def extract_word_keys(texts):
        words = split_words(texts, translation_table)
        return Keys(words.hashes(), words.first_words)

    def attach_estimates(block, keys, estimates):
        counts = to_list_array(estimates.astype(np.int64), keys.offsets)
        return pa.table({"text": block["text"], "counts": counts})

    estimates_df = Sketch(min_block_bytes=1).map_blocks(
        select_texts_by_id(documents(spark, rows)),
        extract_word_keys,
        attach_estimates,
        "text string, counts array<long>",
    )
    true_counts = Counter(word for _, text in rows for word in text.split())
    errors = np.array(
        [
            n - true_counts[word]
            for text, counts in estimates_df.collect()
            for word, n in zip(text.split(), counts)
        ]
    )
    assert len(errors) == true_counts.total()
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.06
