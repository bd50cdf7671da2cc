"""Tests for byte-level substring deduplication and suffix arrays against a brute-force baseline."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epipanel.llm.suffix_array import (
    longest_next_factors,
    longest_previous_factors,
    build_suffix_array,
)
from epipanel.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    index_documents_by_id,
    find_duplicate_positions,
    documents,
    replace_random_words,
    generate_edge_case_rows,
    generate_text,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=6, max_size=50), st.integers(1, 6)
)
def test_longest_previous_and_next_factors_match_brute_force(byte_values, depth):
    starts = np.arange(len(byte_values) - depth + 1)
    suffix_order, lcp = build_suffix_array(
        np.array(byte_values, np.uint8), starts, depth
    )
    windows = [bytes(byte_values[start : start + depth]) for start in starts]

    def max_lcp_length(window, others):
        return max(
            (len(os.path.commonprefix([window, other])) for other in others), default=0
        )

    assert [windows[start] for start in suffix_order] == sorted(windows)
    expected_previous = [
        max_lcp_length(window, windows[:i]) for i, window in enumerate(windows)
    ]
    expected_next = [
        max_lcp_length(window, windows[i + 1 :]) for i, window in enumerate(windows)
    ]
    assert longest_previous_factors(suffix_order, lcp).tolist() == expected_previous
    assert longest_next_factors(suffix_order, lcp).tolist() == expected_next


def assert_matches_brute_force(spark, rows, length, **options):
    doc_bytes = {
        doc_id: text.encode() for doc_id, text in index_documents_by_id(rows).items()
    }
    duplicate_positions = find_duplicate_positions(
        doc_bytes, length, options["keep_first"]
    )
    deduped_rows = remove_repeated_bytes(
        documents(spark, rows), length, **options
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == list(doc_bytes)
    for doc_id, n_bytes, spans, retained, text in deduped_rows:
        removed = duplicate_positions[doc_id]
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        assert n_bytes == len(doc_bytes[doc_id])
        assert list(map(tuple, spans)) == list(zip(starts, ends))
        assert retained == bytes(
            byte for pos, byte in enumerate(doc_bytes[doc_id]) if pos not in removed
        )
        assert text == retained.decode(errors="replace")


@pytest.mark.parametrize("keep_first", [True, False])
def test_deduplicates_frequent_passages_split_across_buckets(spark, keep_first):
    rng = random.Random(6)
    passage = generate_text(rng, 70)
    line = generate_text(rng, 15)
    full_doc = generate_text(rng, 300)
    at_threshold, below_threshold = (rng.randbytes(100).hex()[:n] for n in (200, 199))
    texts = [
        f"{generate_text(rng, 30)} {shared} {generate_text(rng, 30)}"
        for shared in [passage, line] * 50
    ]
    texts += [full_doc] * 40 + [replace_random_words(rng, full_doc, 3)]
    texts += [
        at_threshold,
        f"<{at_threshold}>",
        f"({below_threshold})",
        f"[{below_threshold}]",
    ]
    texts += [
        f"é{at_threshold}é",
        f"ũ{at_threshold}è",
        at_threshold[:120],
        at_threshold[120:],
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *generate_edge_case_rows(rng, 1000)]
    assert_matches_brute_force(
        spark, rows, 200, keep_first=keep_first, bucket_bytes=8000
    )


@pytest.mark.parametrize(("length", "keep_first"), [(1, True), (13, False)])
def test_deduplicates_short_matches_in_small_alphabet(spark, length, keep_first):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(60)))) for i in range(60)]
    assert_matches_brute_force(spark, rows, length, keep_first=keep_first)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no windows"]
)
def test_handles_empty_or_short_input(spark, rows):
    assert_matches_brute_force(spark, rows, 200, keep_first=True)
