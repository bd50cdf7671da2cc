"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Uses prefix filtering. With each document's shingles sorted by ascending frequency, two similar
documents must share one of their first few shingles (the *prefix*), and must share `k` if both
prefixes are extended by `k - 1`. Longer prefixes make the join more expensive but produce fewer
candidates, so `k` is chosen per document from estimated frequencies (Wang, Li and Feng, "Can we
beat the prefix filtering?", 2012). The estimates affect only ordering and cost; candidates are
verified on their full sets, with shingles identified by 64-bit hashes.

Duplicate groups are never expanded into pairs. Identical sets are deduplicated to a single
*representative*. To find groups, the sets sharing a prefix shingle are first compared with one
*pivot*, which connects most near-duplicates; only sets in different groups then need comparing.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, first, greatest, least

from epipanel.llm.arrays import is_run_start, lengths_to_offsets, concat_ranges
from epipanel.llm.corpus import deduplicate_by_id, store, select_texts_by_id
from epipanel.llm.count_min import Keys, Sketch
from epipanel.llm.words import (
    WHITE_SPACE,
    make_translation_table,
    split_words,
    window_hashes,
)
from epipanel.operators.groups import find_component_roots
from epipanel.operators.skew import allocate_salt_buckets, salted_join

MAX_REQUIRED_MATCHES = 8

# Cost of verifying one shingle of a candidate, relative to one row of the prefix join.
VERIFICATION_COST = 0.25

_LOWERCASE_TABLE = make_translation_table(WHITE_SPACE, lower_case=True)


class SimilarPairs(NamedTuple):
    """All similar pairs in a corpus, with identical shingle sets deduplicated.

    `pairs` holds `doc_a` < `doc_b` and their `jaccard`, for representatives only. `members` holds
    every `doc_id`, its `n_shingles` and its `representative`: the smallest id with the same set.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    sketch: Sketch = Sketch(),
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the smallest id in its group.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingles are its distinct
    sequences of `shingle_words` consecutive words; a shorter document forms a single shingle. Two
    documents match if their Jaccard similarity is greater than or equal to `threshold`, and groups
    are the connected components of those matches.

    Null or blank text has no shingles and matches nothing. Rows with a null id are dropped. Rows
    with the same id are deduplicated, keeping the text that sorts last. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    index = _PrefixIndex(docs, shingle_words, threshold, sketch)
    roots = _find_document_roots(index.links(index.pivot_meetings()))
    cross_group_pairs = index.links(index.meetings_across(roots))
    if not cross_group_pairs.isEmpty():
        roots = _find_document_roots(
            cross_group_pairs.select("doc_a", "doc_b").union(roots)
        )
    rooted_sets = index.sets.join(roots, "doc_id", "left")
    return index.members(
        rooted_sets.withColumn("doc_id", coalesce("root", "doc_id")), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one full row per group from `find_near_duplicate_groups`, choosing the smallest id."""
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = store(
        groups.filter("doc_id != component_id").select("doc_id"), "near-copies"
    )
    docs = deduplicate_by_id(docs)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    sketch: Sketch = Sketch(),
) -> SimilarPairs:
    """Return all pairs of distinct sets that match, as defined by `find_near_duplicate_groups`.

    `n` distinct, mutually similar texts produce `n(n - 1) / 2` pairs. If only the groups are
    needed, use `find_near_duplicate_groups`, which avoids materializing all pairs.
    """
    index = _PrefixIndex(docs, shingle_words, threshold, sketch)
    singleton_roots = index.sets.selectExpr("doc_id", "doc_id AS root")
    pairs = index.links(index.meetings_across(singleton_roots))
    return SimilarPairs(pairs, index.members(index.sets, "representative"))


def choose_required_matches(
    frequencies: np.ndarray, prefix: int, n_shingles: int
) -> int:
    """Choose how many prefix shingles a candidate must share, minimizing the estimated cost.

    `frequencies` holds the set's shingle frequencies in prefix order, and `prefix` is the prefix
    length for one match. Each extra match adds one posting list to the join. A candidate needs `k`
    joined rows, so there are at most `join_rows / k` candidates, and never more than for a lower k.
    """
    join_rows = np.cumsum(frequencies[: prefix + MAX_REQUIRED_MATCHES - 1] - 1.0)[
        prefix - 1 :
    ]
    max_candidates = np.minimum.accumulate(join_rows / np.arange(1, len(join_rows) + 1))
    return (
        int(np.argmin(join_rows + VERIFICATION_COST * n_shingles * max_candidates)) + 1
    )


class _PrefixIndex:
    """Inverted index over the prefixes of the distinct shingle sets that could have a match.

    Each *entry* holds its set's `size` and required `matches`, the number of shingles from this
    position onward (`n_left`), and an upper bound on the overlap with a matching set
    (`most_common`). A *meeting* is a co-occurrence: two entries for the same shingle.
    """

    def __init__(
        self, docs: DataFrame, shingle_words: int, threshold: float, sketch: Sketch
    ):
        if shingle_words < 1 or not 0.001 <= threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 0.001 to 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        profiles = sketch.map_blocks(
            select_texts_by_id(docs),
            partial(_build_shingle_sets, shingle_words=shingle_words),
            partial(_profiles, threshold=self._threshold),
            "doc_id long, size long, digest binary, prefix int, matches int, shared array<long>",
        )
        self._profiles = store(profiles, "shingle-profiles")
        sets = self._profiles.filter("digest IS NOT NULL").groupBy("digest")
        set_cols = (
            first(name).alias(name) for name in ("size", "prefix", "matches", "shared")
        )
        sets = sets.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"), *set_cols
        )
        self.sets = store(sets, "shingle-sets")
        self._entries = store(self._entries_with_pivots(), "prefix-entries")

    def _reach(self, overlap: str) -> str:
        """Build SQL for the size of the largest set that can match, given `overlap` shingles."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"(bigint({overlap}) * {numerator + denominator} div {numerator} - size)"

    def _entries_with_pivots(self) -> DataFrame:
        """Return entries that could match, with their shingle's pivot (highest `n_left / size`).

        Applies a positional filter: the overlap of two sets is bounded by the shingles remaining
        from their first common one. This prunes the many documents that share a long passage
        which is still too short to meet the threshold.
        """
        entries = self.sets.selectExpr(
            "doc_id",
            "size",
            "matches",
            "size(shared) AS n_shared",
            "posexplode(slice(shared, 1, prefix)) AS (place, shingle)",
        ).selectExpr(
            "shingle", "doc_id", "size", "matches", "n_shared - place AS n_left"
        )
        # Pivots vary by shingle, so they cannot require more than one match.
        pivot_struct = (
            "struct(doc_id, size, 1 AS matches, n_left, n_left AS most_common)"
        )
        shingle_stats = entries.groupBy("shingle").agg(
            count("*").alias("n"),
            F.min("size").alias("least_size"),
            expr(f"max({self._reach('n_left')}) AS most_reach"),
            expr(
                f"max({self._reach('n_left + matches - 1')}) >= min(size) AS may_match"
            ),
            expr(f"max_by({pivot_struct}, (n_left / size, -doc_id)) AS pivot"),
        )
        shingle_stats = store(
            shingle_stats.filter("n > 1 AND may_match"), "prefix-shingles"
        )
        can_be_first_match = (
            f"{self._reach('n_left')} >= least_size AND size <= most_reach"
        )
        max_overlap = (
            f"max(if({can_be_first_match}, n_left, NULL)) OVER (PARTITION BY doc_id)"
        )
        entry_struct = "struct(doc_id, size, matches, n_left, most_common)"
        return (
            _join_shingles(entries, shingle_stats, counts=shingle_stats)
            .withColumn("most_common", expr(max_overlap))
            .filter("n_left <= most_common")
            .selectExpr("shingle", "doc_id", f"{entry_struct} AS entry", "pivot")
        )

    def pivot_meetings(self) -> DataFrame:
        """Pair each entry with its shingle's pivot, producing at most one row per entry."""
        return self._entries.selectExpr("entry AS a", "pivot AS b").filter(
            "a.doc_id != b.doc_id"
        )

    def meetings_across(self, roots: DataFrame) -> DataFrame:
        """Return all entry pairs that share a shingle but have different component roots.

        Each shingle's largest group appears on only one side of the join, so it is never joined
        with itself.
        """
        entries = self._entries.join(roots, "doc_id", "left")
        entries = entries.selectExpr(
            "shingle", "doc_id", "entry", "nvl(root, doc_id) AS root"
        )
        group_sizes = entries.groupBy("shingle", "root").agg(count("*").alias("n"))
        shingle_stats = group_sizes.groupBy("shingle").agg(
            count("*").alias("n_groups"),
            expr("max_by(root, (n, root)) AS largest"),
            F.sum("n").alias("n"),
        )
        shingle_stats = store(shingle_stats.filter("n_groups > 1"), "mixed-shingles")
        entries = store(
            _join_shingles(entries, shingle_stats, counts=shingle_stats),
            "mixed-entries",
        )
        other_entries = entries.filter("root != largest")
        other_entries = other_entries.selectExpr(
            "shingle", "entry AS b", "root AS other_root"
        )
        return (
            _join_shingles(entries, other_entries, counts=shingle_stats)
            .filter("root = largest OR root < other_root")
            .selectExpr("entry AS a", "b")
        )

    def links(self, entry_pairs: DataFrame) -> DataFrame:
        """Return document pairs that have enough prefix matches and meet the Jaccard threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        meets_threshold = f"bigint({{}}) * {numerator + denominator} >= (a.size + b.size) * {numerator}".format
        required_matches = "least(a.matches, b.matches)"
        # A pair's prefixes end once the required matches plus the remaining shingles can no longer
        # meet the threshold.
        overlap_bound = f"least(a.n_left, b.n_left) + {required_matches} - 1"
        candidates = (
            entry_pairs.filter(
                meets_threshold(f"least({overlap_bound}, a.most_common, b.most_common)")
            )
            .groupBy(
                least("a.doc_id", "b.doc_id").alias("doc_a"),
                greatest("a.doc_id", "b.doc_id").alias("doc_b"),
            )
            .agg(expr(f"count(*) >= min({required_matches}) AS is_candidate"))
        )
        pairs = candidates = store(candidates.filter("is_candidate"), "candidate-pairs")
        for side, other_side in "ab", "ba":
            join_key = f"doc_{side}"
            sets = self.sets.selectExpr(
                f"doc_id AS {join_key}", f"struct(size, shared) AS {side}"
            )
            hot_keys = allocate_salt_buckets(
                candidates.groupBy(join_key).count(), [join_key], "count"
            )
            pairs = salted_join(
                pairs, sets, [join_key], salt_by=f"doc_{other_side}", hot=hot_keys
            )
        verified_pairs = (
            pairs.withColumn(
                "common", expr("size(array_intersect(a.shared, b.shared))")
            )
            .filter(meets_threshold("common"))
            .selectExpr(
                "doc_a", "doc_b", "common / (a.size + b.size - common) AS jaccard"
            )
        )
        return store(verified_pairs, "links")

    def members(self, sets: DataFrame, id_col: str) -> DataFrame:
        """Return every document with its set's `doc_id` in `id_col`, falling back to its own id."""
        set_ids = sets.selectExpr("digest", f"doc_id AS {id_col}")
        hot_keys = allocate_salt_buckets(self.sets, ["digest"], "n_copies")
        docs = salted_join(
            self._profiles,
            set_ids,
            ["digest"],
            salt_by="doc_id",
            how="left",
            hot=hot_keys,
        )
        return docs.selectExpr(
            "doc_id", "size AS n_shingles", f"nvl({id_col}, doc_id) AS {id_col}"
        )


def _join_shingles(
    entries: DataFrame, other: DataFrame, counts: DataFrame
) -> DataFrame:
    hot_keys = allocate_salt_buckets(counts, ["shingle"], "n")
    return salted_join(entries, other, ["shingle"], salt_by="doc_id", hot=hot_keys)


def _find_document_roots(edges: DataFrame) -> DataFrame:
    return find_component_roots(edges.select("doc_a", "doc_b")).withColumnRenamed(
        "node", "doc_id"
    )


def _build_shingle_sets(texts: list[bytes], shingle_words: int) -> Keys:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(texts, _LOWERCASE_TABLE)
    n_words = np.diff(words.first_words)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_offsets = words.first_words + np.arange(len(texts) + 1) * (shingle_words - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingles = window_hashes(padded, shingle_words)[
        concat_ranges(padded_offsets[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles)
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    return Keys(
        shingles[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )


def _profiles(
    block: pa.Table, sets: Keys, frequencies: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Compute each set's size and, if it has enough to match, its `shared` shingles, rarest first.

    Shingles with a frequency of 1 would sort first but cannot match, so they are dropped and the
    prefix is shortened accordingly. The full prefix is needed only to match much smaller sets.
    Most candidates are of similar size, so costs are estimated on the shorter prefix they need.
    """
    sizes = np.diff(sets.offsets)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[sets.offsets])

    def get_prefix_lengths(overlap: Fraction) -> np.ndarray:
        return n_shared + (-sizes * overlap.numerator // overlap.denominator) + 1

    prefix_lengths = get_prefix_lengths(threshold)
    typical_lengths = get_prefix_lengths(2 * threshold / (1 + threshold)).clip(min=1)
    matches = np.ones(len(block), np.int32)
    digests = [None] * len(block)
    shared = [None] * len(block)
    for i in np.flatnonzero((sizes > 0) & (prefix_lengths > 0)):
        doc_slice = slice(sets.offsets[i], sets.offsets[i + 1])
        freq_order = np.argsort(frequencies[doc_slice], kind="stable")[
            sizes[i] - n_shared[i] :
        ]
        digests[i] = xxhash.xxh3_128_digest(sets.values[doc_slice])
        shared[i] = sets.values[doc_slice][freq_order].view(np.int64)
        matches[i] = choose_required_matches(
            frequencies[doc_slice][freq_order], typical_lengths[i], sizes[i]
        )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "prefix": (prefix_lengths + matches - 1).astype(np.int32),
            "matches": matches,
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )
