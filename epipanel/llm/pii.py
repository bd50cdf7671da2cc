"""Detect and redact personal data (PII) by scoring candidate spans with boosted trees.

High-recall patterns generate the candidates (`pii_candidates`). Those marked as certain, such as a
card number with a valid checksum, are always accepted. The rest are scored on format and context,
and accepted if their calibrated probability meets the threshold for their kind. The trees are
compiled to SQL, so the detector runs as a single projection with no Python UDFs and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from epipanel.llm.boosting import Split, fit_trees, predict, trees_as_sql
from epipanel.llm.expressions import let, prefix_scan
from epipanel.llm.ordinal import fit_cumulative_logit, sigmoid
from epipanel.llm.pii_candidates import (
    FEATURES,
    PII_KINDS,
    find_candidate_spans,
    features,
)
from epipanel.llm.pii_examples import generate_synthetic_examples


@dataclass(frozen=True)
class Detector:
    """Boosted trees, their linear calibration to log-odds, and per-kind probability thresholds."""

    trees: list[Split | float]
    slope: float
    offset: float
    thresholds: dict[str, float]


def default_detector(spark: SparkSession) -> Detector:
    """Fit a detector on synthetic sentences. The result is deterministic."""
    return fit_detector(generate_synthetic_examples(spark))


def fit_detector(
    labeled_docs: DataFrame,
    *,
    precision: float = 0.98,
    max_candidates: int = 50_000,
    n_trees: int = 24,
    depth: int = 5,
) -> Detector:
    """Fit a detector on `text` and its ground-truth `spans`, each with `kind`, `start` and `end`.

    Collects up to `max_candidates` uncertain candidates, sampled by hash. A candidate is positive
    if it exactly matches a labeled span. Two thirds of the texts are used to train the trees. The
    rest are held out for calibration (Platt, 1999) and to select each kind's threshold: the lowest
    value of at least 0.5 that achieves `precision`. If the holdout set lacks either positive or
    negative candidates, the detector accepts only spans marked as certain.
    """
    is_pii = (
        "exists(spans, s -> s.kind = c.kind AND s.start = c.start AND s.end = c.end)"
    )
    sample = (
        labeled_docs.selectExpr("nvl(text, '') AS text", "spans")
        .selectExpr(
            "xxhash64(text) AS draw",
            "spans",
            f"explode({find_candidate_spans('text')}) AS c",
        )
        .filter("NOT c.is_certain")
        .selectExpr(
            "draw", "c.kind", f"{features()} AS features", f"{is_pii} AS is_personal"
        )
        .orderBy("draw", "kind", "features", "is_personal")
        .limit(max_candidates)
        .collect()
    )
    feature_matrix = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    labels = np.array([bool(row.is_personal) for row in sample], np.int64)
    is_holdout = np.array([row.draw % 3 == 0 for row in sample], bool)
    if len(set(labels[is_holdout])) < 2:
        return Detector([0.0], 0.0, 0.0, dict.fromkeys(PII_KINDS, 1.0))

    trees = fit_trees(
        feature_matrix[~is_holdout],
        labels[~is_holdout],
        n_trees,
        depth,
        learning_rate=0.6,
    )
    scores, labels = predict(trees, feature_matrix[is_holdout]), labels[is_holdout]
    (slope,), (cutpoint,) = fit_cumulative_logit(scores[:, None], labels, np.ones(1))
    probs = sigmoid(slope * scores - cutpoint)
    kinds = np.array([row.kind for row in sample])[is_holdout]
    thresholds = {
        kind: _threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in PII_KINDS
    }
    return Detector(trees, float(slope), float(-cutpoint), thresholds)


def find_personal_data(
    docs: DataFrame, detector: Detector, output: str = "pii"
) -> DataFrame:
    """Add an array column `output` with the PII spans in each full text, sorted by start and kind.

    Each span has `kind`, `start` and `end` (code point offsets, end exclusive), `probability` and
    `is_certain`. Spans marked as certain are always kept, even if they overlap. Any other span is
    dropped if a single span contains it; for identical ranges, the more probable one is kept.

    Null or empty text has no spans. All rows are preserved, including duplicates.
    """
    return docs.withColumn(output, _build_span_expression("spans", detector))


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Replace the spans from `find_personal_data` in `text` with placeholders such as `<EMAIL>`.

    Overlapping spans are merged into one placeholder, using the first span's kind. Text without
    spans, including null text, is unchanged. All rows and other columns are preserved.
    """
    # Fixed-width UTF-32 allows constant-time seeks. Prepend a BOM because the decoder strips one.
    slice_template = "decode(concat(X'0000FEFF', substring(wide, 4 * since + 1, 4 * ({} - since))), 'UTF-32')"
    segment = let(
        f"if(s.start < since, '', concat({slice_template.format('s.start')}, '<', upper(s.kind), '>'))",
        since="nvl(get(reached, i - 1), 0)",
    )
    trailing_text = "substring(body, element_at(reached, -1) + 1)"
    redacted_sql = let(
        f"concat(array_join(transform(spans, (s, i) -> {segment}), ''), {trailing_text})",
        wide="encode(make_valid_utf8(body), 'UTF-32')",
        ends="spans.end",
        reached=prefix_scan("ends", "greatest(so_far, next)"),
    )
    redacted_col = _build_span_expression(
        f"if(size(spans) > 0, {redacted_sql}, NULL)", detector
    )
    return docs.withColumn("text", coalesce(redacted_col, col("text")))


def _build_span_expression(result_sql: str, detector: Detector) -> Column:
    """Build a column from `result_sql`, binding `body` to the text and `spans` to its PII spans."""
    log_odds = f"{detector.slope!r}D * {trees_as_sql(detector.trees, 'x')} + {detector.offset!r}D"
    probability = (
        f"if(c.is_certain, 1D, {let(f'1 / (1 + exp(-({log_odds})))', x=features())})"
    )
    scored = f"""transform({find_candidate_spans('body')}, c -> named_struct(
        'kind', c.kind, 'start', c.start, 'end', c.end,
        'probability', {probability}, 'is_certain', c.is_certain))"""
    thresholds = ", ".join(
        f"'{kind}', {min_prob!r}D" for kind, min_prob in detector.thresholds.items()
    )
    accepted = f"filter({scored}, s -> s.probability >= map({thresholds})[s.kind])"
    keep_condition = "s.is_certain OR s.end > nvl(get(reached, i - 1), 0)"
    deduplicated = f"filter(widest_first, (s, i) -> {keep_condition})"
    spans = let(
        _sort_spans(
            deduplicated, f"s.start, array_position(array{PII_KINDS!r}, s.kind)"
        ),
        widest_first=_sort_spans(
            accepted, "s.start, -s.end, NOT s.is_certain, -s.probability"
        ),
        ends="widest_first.end",
        reached=prefix_scan("ends", "greatest(so_far, next)"),
    )
    return expr(let(result_sql, body="nvl(string(text), '')", spans=spans))


def _sort_spans(spans: str, keys: str) -> str:
    return f"sort_array(transform({spans}, s -> named_struct('key', ({keys}), 'span', s))).span"


def _threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold of at least 0.5 that achieves `precision`, or 1 if none does."""
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        if labels[probs >= threshold].sum() >= precision * (probs >= threshold).sum():
            return float(threshold)
    return 1.0
