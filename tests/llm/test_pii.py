"""Tests for rule-based PII spans against reference regexes and model predictions on held-out text.

All personal data and credentials in these tests are synthetic.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from epipanel.llm.boosting import fit_trees, predict, trees_as_sql
from epipanel.llm.pii import (
    default_detector,
    find_personal_data,
    fit_detector,
    redact_personal_data,
)
from epipanel.llm.pii_candidates import PII_KINDS
from epipanel.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import documents, generate_edge_case_rows
from tests.support import get_physical_plan, rows_of, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def detector(spark):
    return default_detector(spark)


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected_pii_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def test_rule_based_spans_match_reference_regexes(spark, detector):
    rng = random.Random(7)
    parts = [
        "a@b.c",
        "1.2.3.4",
        "0255.",
        "256",
        "4111111111111111",
        "+1 (555) 010-0199",
        "é",
        "😀",
    ]
    parts += [*"0123456789 .-+@_x(\n", " ", " "]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "7" * 6000,
        "1 " * 20_000,
        "😀 a@b.c " * 3000,
        "a@b" + ".c" * 20_000,
    ]
    rows = [*enumerate(texts), *generate_edge_case_rows(rng, 1000)]
    result = find_personal_data(documents(spark, rows), detector, output="spans")
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    result = result.collect()
    assert len(result) == len(rows)
    for row in result:
        assert [
            span[:3] for span in row.spans if span.is_certain
        ] == expected_pii_spans(row.text or "")


def test_redacts_handwritten_sentences(spark, detector):
    non_pii_texts = [
        "Invoice 415-555-0142 is overdue",
        "It was published on 1984-03-12, and sold 1250000 copies.",
        "see commit 9fceb02d0ae598e95dc970b74767f19372d61af8",
        "Warning: everything between 10:30:15 and 11:00:00",
        "",
        None,
    ]
    cases = dict(zip(non_pii_texts, non_pii_texts)) | {
        "😀\ufeff Ask jo@example.org\ufeff or 10.1.2.3!": "😀\ufeff Ask <EMAIL>\ufeff or <IP>!",
        "Please call 415-555-0142 today": "Please call <PHONE> today",
        "She was born 1984-03-12.": "She was born <BIRTH_DATE>.",
        "jo.doe [at] example [dot] org": "<EMAIL>",
        'my token = "9fceb02d0ae598e95dc970b74767f19372d61af8"': 'my token = "<SECRET>"',
        "use password=hunter22 there": "use password=<SECRET> there",
        "+1 (269) 555-0196 4111111111111111": "<PHONE> <CARD>",
        "4111111111111111@example.com 078-05-1120": "<EMAIL> <NATIONAL_ID>",
    }
    docs_df = documents(spark, list(enumerate(cases)))
    redacted_df = redact_personal_data(docs_df, detector)
    assert redacted_df.columns == docs_df.columns
    assert rows_of(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))


def test_precision_and_recall_on_unseen_values(spark, detector):
    holdout_df = generate_synthetic_examples(spark, repeats=20).subtract(
        generate_synthetic_examples(spark)
    )
    rows = find_personal_data(holdout_df, detector).collect()
    true_spans = {(row.text, *span) for row in rows for span in row.spans}
    detected_spans = {
        (row.text, *span[:3]): span.is_certain for row in rows for span in row.pii
    }
    model_spans = {
        span for span, is_certain in detected_spans.items() if not is_certain
    }
    assert len(model_spans & true_spans) > 0.97 * len(model_spans)
    assert len(true_spans & detected_spans.keys()) > 0.95 * len(true_spans)


def test_sql_tree_predictions_match_python(spark):
    features = np.random.default_rng(7).integers(0, 9, (300, 3))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_trees(features, labels, n_trees=8, depth=3, learning_rate=0.5)
    df = table(spark, "n int, x array<int>", enumerate(features.tolist()))
    sql_scores = [
        value for _, value in rows_of(df.select("n", expr(trees_as_sql(trees, "x"))))
    ]
    assert sql_scores == pytest.approx(predict(trees, features))
    assert ((np.array(sql_scores) > 0) == labels).all()


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_detector = fit_detector(generate_synthetic_examples(spark, repeats=0))
    docs_df = documents(spark, [(1, "a@b.c, call 415-555-0142")])
    redacted_df = redact_personal_data(docs_df, untrained_detector)
    assert rows_of(redacted_df, "text") == [("<EMAIL>, call 415-555-0142",)]
    assert find_personal_data(documents(spark, []), untrained_detector).collect() == []
