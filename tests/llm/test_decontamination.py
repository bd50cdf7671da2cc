"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from epipanel.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, lower, generate_edge_case_rows, generate_text

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, window=10):
    word_matches = list(WORD_PATTERN.finditer(lower(text)))
    words = [match.group() for match in word_matches]
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(lower(item_text))
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add(item_id)
    span_starts = sorted(
        pos for pos in matched_positions if pos - 1 not in matched_positions
    )
    span_ends = sorted(
        pos for pos in matched_positions if pos + 1 not in matched_positions
    )
    spans = [
        (word_matches[a].start(), word_matches[b].end(), a, b + 1)
        for a, b in zip(span_starts, span_ends)
    ]
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, item_ids - {None})),
        spans,
    )


@pytest.mark.parametrize(
    "automaton_text_bytes", [1 << 19, 200], ids=["one part", "several parts"]
)
def test_contamination_matches_brute_force(spark, automaton_text_bytes):
    rng = random.Random(10)
    first = generate_text(rng, 30)
    second = generate_text(rng, 25)
    items = [(2, first), (10, second), (10, second), (11, first[:90]), (3, "Why not?")]
    items += [(4, "ha ha"), (5, None), (6, "?!"), (None, "nameless item")]
    words = first.split()
    texts = [
        first,
        f"😀 é {first.replace(' ', ',\n')}!",
        f"{second} {first}",
        "WHY... NOT",
        "why",
    ]
    texts += [
        "not",
        "why nothing",
        " ".join(words[3:13]),
        " ".join(words[3:12]),
        "a nameless item",
    ]
    texts += [f"{generate_text(rng, 20_000)} {second} {generate_text(rng, 5)} why_not"]
    rows = [*enumerate(texts), *generate_edge_case_rows(rng, 100)]
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    results = find_contamination(
        documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id"),
        benchmark,
        output="spans",
        automaton_text_bytes=automaton_text_bytes,
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (
            *row.spans[:3],
            list(map(tuple, row.spans.spans)),
        ) == brute_force_contamination(row.text, items)


def test_questions_and_answers_are_matched_separately(spark):
    # Synthetic benchmark question.
    items = [("q1", "Which river is longest?", "The Nile is")]
    benchmark = spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )
    docs = documents(spark, [(1, "the nile is long"), (2, "is longest the"), (3, None)])
    docs = docs.withColumnRenamed("data", "contamination")
    clean_docs = drop_contaminated(docs, benchmark, 3, fields=("question", "answer"))
    assert sorted(clean_docs.collect()) == sorted(docs.filter("doc_id > 1").collect())


def test_empty_tables(spark):
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    benchmark = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert (
        drop_contaminated(documents(spark, [(1, "a b")]), empty_benchmark).count() == 1
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []
