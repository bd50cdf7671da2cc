"""Synthetic test corpora and pure Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "block",
    "data",
    "start",
    "n",
    "row",
    "spans",
    "size",
    "digest",
    "kind",
    "x",
    "i",
)


def documents(spark, rows):
    """Build a multi-partition DataFrame of (doc_id, text) rows with colliding extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [f"'{name}' AS {name}" for name in COLLIDING_COLUMN_NAMES]
    return (
        spark.createDataFrame(table)
        .repartition(3, "text")
        .selectExpr("*", *extra_columns)
    )


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, some containing two- or four-byte UTF-8 characters."""
    prefixes = ("w", "W", "é", "😀")
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"{prefixes[word_id % 4]}{word_id // 4}" for word_id in word_ids)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with randomly chosen words replaced by new ones."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def generate_edge_case_rows(rng: random.Random, first_id: int) -> list[tuple]:
    """Generate null, blank and very long texts, a null ID, a duplicate row and a duplicate ID."""
    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    texts = [None, "", " \t\n ", "one", "ONE", "a\0b", "x" * 70_000, "x" * 70_001]
    texts += [f"{long_text} {long_text[:5000]}", "ha " * 400, "non\u00a0breaking space"]
    rows = list(enumerate(texts, first_id))
    return rows + [
        (None, duplicate_text),
        (-5, duplicate_text),
        (-5, duplicate_text),
        (-6, "a"),
        (-6, None),
        (-6, "b c"),
    ]


def index_documents_by_id(rows) -> dict[int, str]:
    """Map each non-null ID, in sorted order, to the text the comparison operators use for it."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "", key=str.encode)
    return dict(sorted(texts.items()))


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def find_duplicate_positions(
    sequences: dict[int, tuple | bytes], length: int, keep_first: bool
) -> dict[int, set]:
    """Return positions covered by duplicate windows, skipping first occurrences if `keep_first`."""

    def sliding_windows(items):
        return (
            items[start : start + length] for start in range(len(items) - length + 1)
        )

    counts = Counter(
        window for items in sequences.values() for window in sliding_windows(items)
    )
    seen, positions = set(), {}
    for doc_id, items in sequences.items():
        positions[doc_id], covered_end = set(), 0
        for start, window in enumerate(sliding_windows(items)):
            if window in seen if keep_first else counts[window] > 1:
                positions[doc_id].update(
                    range(max(start, covered_end), covered_end := start + length)
                )
            seen.add(window)
    return positions


def shingle_sets(texts: dict[int, str], n: int = 5) -> dict[int, frozenset]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(lower(text))
        starts = range(max(len(words) - n + 1, min(len(words), 1)))
        shingles[doc_id] = frozenset(
            tuple(words[start : start + n]) for start in starts
        )
    return shingles


def find_jaccard_pairs(
    shingles: dict[int, frozenset], threshold: float = 0.75
) -> dict[tuple, float]:
    pairs = {}
    for a, b in combinations(shingles, 2):
        if overlap := len(shingles[a] & shingles[b]):
            similarity = Fraction(
                overlap, len(shingles[a]) + len(shingles[b]) - overlap
            )
            if similarity >= Fraction(str(threshold)):
                pairs[a, b] = float(similarity)
    return pairs


def find_connected_components(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {doc_id: min(component) for doc_id, component in components.items()}
