"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from epipanel.llm import jaccard_join
from epipanel.llm.count_min import Keys, Sketch
from epipanel.llm.jaccard_join import (
    MAX_REQUIRED_MATCHES,
    drop_near_duplicates,
    find_near_duplicate_groups,
    choose_required_matches,
    find_similar_pairs,
)
from tests.llm.support import (
    index_documents_by_id,
    find_connected_components,
    documents,
    replace_random_words,
    find_jaccard_pairs,
    generate_edge_case_rows,
    generate_text,
    shingle_sets,
)


def corpus():
    """Build groups of texts with similarities below, at and above the threshold."""
    rng = random.Random(1)
    texts = []
    for n_words in 6, 12, 40, 100, 300:
        base = generate_text(rng, n_words)
        texts += [
            replace_random_words(rng, base, rng.randrange(n_words // 25 + 2))
            for _ in range(25)
        ]
        texts += [
            " ".join(base.split()[: n_words * tenths // 10]) for tenths in (6, 7, 8, 9)
        ]
    for n_words in range(30, 130, 2):
        base = generate_text(rng, n_words)
        texts += [base, replace_random_words(rng, base, max(n_words // 40, 1))]
    words = generate_text(rng, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [
        "a b c d e f g h",
        "A B C D E F G",
        "p q r s t u v",
        "p q r s t u",
        "É",
        "é",
    ]
    texts += [generate_text(rng, rng.randrange(5, 60), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_rows(rng, 1000)]


def test_groups_match_brute_force(spark):
    shingles = shingle_sets(index_documents_by_id(corpus()))
    component_ids = find_connected_components(shingles, find_jaccard_pairs(shingles))
    groups = find_near_duplicate_groups(documents(spark, corpus())).collect()
    assert sorted(map(tuple, groups)) == [
        (i, len(shingles[i]), component_ids[i]) for i in shingles
    ]


@pytest.mark.parametrize(
    ("n", "threshold", "sketch"),
    [(5, 0.75, Sketch()), (2, 0.4, Sketch(depth=1, width_per_byte=0.001))],
    ids=["defaults", "full sketch"],
)
def test_pairs_match_brute_force(spark, n, threshold, sketch):
    shingles = shingle_sets(index_documents_by_id(corpus()), n)
    first_ids = {}
    representatives = {
        i: first_ids.setdefault(shingle_set, i) if shingle_set else i
        for i, shingle_set in shingles.items()
    }
    pairs, members = find_similar_pairs(
        documents(spark, corpus()), n, threshold, sketch
    )
    expected = find_jaccard_pairs(
        {i: shingles[i] for i in first_ids.values()}, threshold
    )
    assert sorted(map(tuple, pairs.collect())) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    assert {
        row.doc_id: row.representative for row in members.collect()
    } == representatives


def test_large_duplicate_groups_are_not_expanded_into_pairs(spark, monkeypatch):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    duplicate_text = generate_text(rng, 150)
    shared_passage = generate_text(rng, 80)
    texts = [replace_random_words(rng, base_text, 1) for _ in range(1500)] + [
        duplicate_text
    ] * 1500
    texts += [f"{shared_passage} {generate_text(rng, 20)}" for _ in range(1500)]
    candidate_counts = []
    original_links = jaccard_join._PrefixIndex.links

    def links_spy(index, candidates):
        candidate_counts.append(candidates.count())
        return original_links(index, candidates)

    monkeypatch.setattr(jaccard_join._PrefixIndex, "links", links_spy)
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        1500,
        *range(3000, 4500),
    ]
    assert sum(candidate_counts) < 50 * len(texts)


def test_prefix_extends_only_over_rare_shingles():
    assert (
        choose_required_matches(np.full(100, 3), prefix=26, n_shingles=100)
        == MAX_REQUIRED_MATCHES
    )
    assert (
        choose_required_matches(
            np.repeat([3, 10**6], [28, 72]), prefix=26, n_shingles=100
        )
        == 3
    )
    assert (
        choose_required_matches(
            np.repeat([3, 10**6], [26, 74]), prefix=26, n_shingles=100
        )
        == 1
    )
    assert choose_required_matches(np.array([2]), prefix=1, n_shingles=1) == 1


def test_prefix_excludes_frequent_shingles_for_set_just_below_threshold():
    shingles = Keys(np.arange(140, dtype=np.uint64), np.array([0, 140]))
    frequencies = np.repeat([2, 5000], [24, 116])
    block = pa.table({"doc_id": [1]})
    (profile,) = jaccard_join._profiles(
        block, shingles, frequencies, Fraction(3, 4)
    ).to_pylist()
    # Sets of 140 need an overlap of 120, so the prefix length is 21, leaving 3 extra rare shingles.
    assert profile["matches"] == 4


def test_empty_table(spark):
    groups = find_near_duplicate_groups(documents(spark, []))
    assert (groups.columns, groups.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )
