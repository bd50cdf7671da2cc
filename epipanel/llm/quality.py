"""A quality classifier trained on graded ratings, using ordinal regression on hashed features.

Features are the hashes of a text's distinct words and of thresholded style metrics, such as "over
20% of its letters are uppercase". A linear model gives a score, and ordered thresholds convert the
score into the probability of reaching each grade. Filtering uses this tail probability, so one
model supports both strict and lenient filters.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    xxhash64,
)

from epipanel.llm.arrays import is_run_start, to_list_array, iter_slices, encode_utf8
from epipanel.llm.corpus import store, select_texts_by_id, temp_column_name
from epipanel.llm.ordinal import fit_cumulative_logit, sigmoid
from epipanel.llm.words import (
    NOT_ALPHANUMERIC,
    SPACE,
    make_translation_table,
    mix64,
    split_words,
    window_hashes,
)

# Minimum z-score for feature selection: the difference in mean grade between documents with and
# without the feature, in standard errors.
MIN_EVIDENCE = 4.0

# L2 penalty for a feature at the minimum z-score. It scales inversely with the squared z-score.
L2_PENALTY = 0.25

_NORMALIZATION_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower_case=True)
_STYLE_LEVELS = np.array([0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 0.9])
_BYTE_CLASSES = (
    bytes.isupper,
    bytes.isdigit,
    lambda byte: byte in b"!#$%&*+/<=>?@[\\]^_{|}~",
)
_BYTE_CLASS_TABLES = [
    bytes(predicate(bytes([code])) for code in range(256))
    for predicate in _BYTE_CLASSES
]


@dataclass(frozen=True)
class QualityModel:
    """Ascending feature hashes with their weights, and ascending grades with their cut points."""

    features: list[int]
    weights: list[float]
    grades: list[float]
    thresholds: list[float]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the sum of feature weights for each text."""
        rows, features = extract_text_features(texts)
        columns, is_known = _look_up_features(
            features, np.array(self.features, np.int64)
        )
        return np.bincount(
            rows[is_known], np.take(self.weights, columns[is_known]), len(texts)
        )

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each score."""
        cumulative_probs = sigmoid(np.array(self.thresholds) - scores[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0, append=1)


def ratings_from_flags(labels: DataFrame) -> DataFrame:
    """Convert the binary `toxic` and `quality` flags to grades.

    Toxic documents get 0; non-toxic ones get 1 for low quality and 2 for high quality. The grade
    is null when null flags leave it undetermined.
    """
    grade_expr = "CASE WHEN toxic = 1 THEN 0 WHEN toxic = 0 THEN 1 + quality END"
    return labels.selectExpr("doc_id", f"{grade_expr} AS grade")


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 400,
) -> QualityModel:
    """Fit a model on `ratings`, which have a `doc_id` and a `grade` on a small numeric scale.

    At most `max_examples` rated documents are sampled by the hash of their id. Spark selects the
    `max_features` features most significantly associated with the grade. Only the resulting bit
    matrix, at most `max_examples` by `max_features`, is collected to the driver for fitting.

    Ratings with no grade or no matching document are ignored, and a document with several ratings
    gets the lowest. With no ratings the model has no grades; with a single distinct grade it
    always predicts that grade.
    """
    texts = select_texts_by_id(docs)
    sampled_ratings = (
        ratings.selectExpr("doc_id", "double(grade) AS grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    features = arrow_udf(_extract_feature_lists, "array<long>")("text").alias(
        "features"
    )
    examples = texts.join(broadcast(sampled_ratings), "doc_id").select(
        "doc_id", "grade", features
    )
    examples = store(examples, "rated-features")
    z_scores = dict(sorted(_select_features(examples).limit(max_features).collect()))
    vocabulary = np.array(list(z_scores), np.int64)

    @arrow_udf("binary")
    def pack_features(batch: pa.Array) -> pa.Array:
        bitmaps = (
            np.packbits(_look_up_features(vocabulary, hashes.values.to_numpy())[1])
            for hashes in batch
        )
        return pa.array([bitmap.tobytes() for bitmap in bitmaps], pa.binary())

    rows = sorted(
        examples.select("grade", pack_features("features").alias("bits")).collect()
    )
    grades, ranks = np.unique([row.grade for row in rows], return_inverse=True)
    packed = np.frombuffer(b"".join(row.bits for row in rows), np.uint8)
    design_matrix = np.unpackbits(
        packed.reshape(len(rows), ceil(len(vocabulary) / 8)), 1, len(vocabulary)
    )
    penalties = L2_PENALTY * (MIN_EVIDENCE / np.array(list(z_scores.values()))) ** 2
    weights, thresholds = fit_cumulative_logit(design_matrix, ranks, penalties)
    return QualityModel(
        vocabulary.tolist(), weights.tolist(), grades.tolist(), thresholds.tolist()
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
    output: str = "quality",
) -> DataFrame:
    """Add the struct column `output` with `score`, `expected_grade`, `tail_probability` and `keep`.

    The tail probability is P(grade >= `min_grade`), where `min_grade` defaults to the model's
    highest grade. `keep` is true when it is at least `min_probability`. Full texts are scored
    without a shuffle. No rows are dropped, and null text is scored as empty. A model with no
    grades returns null predictions and sets `keep` for every document.
    """
    prediction_schema = (
        "struct<score: double, expected_grade: double, tail_probability: double>"
    )
    grades = np.array(model.grades)

    @arrow_udf(prediction_schema)
    def predict(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [model.scores(encode_utf8(texts[rows])) for rows in iter_slices(texts)]
        )
        probs = model.chances(scores)
        tail_probs = probs[
            :, grades >= (grades[-1] if min_grade is None else min_grade)
        ].sum(axis=1)
        field_names = ["score", "expected_grade", "tail_probability"]
        return pa.StructArray.from_arrays(
            [scores.astype(float), probs @ grades, tail_probs], field_names
        )

    null_prediction = expr("(NULL, NULL, NULL)").cast(prediction_schema)
    docs = docs.withColumn(
        output, predict(expr("string(text)")) if model.grades else null_prediction
    )
    keep = coalesce(col(output)["tail_probability"] >= min_probability, lit(True))
    return docs.withColumn(output, col(output).withField("keep", keep))


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    min_grade: float | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `keep`, preserving the input schema."""
    quality_col = temp_column_name(docs)
    scored = score_quality(docs, model, min_grade, min_probability, quality_col)
    return scored.filter(col(quality_col)["keep"]).drop(quality_col)


def extract_text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text index, 32-bit feature hash) pairs as two parallel arrays."""
    words = split_words(texts, _NORMALIZATION_TABLE)
    hashes = words.hashes()
    n_words = np.diff(words.first_words)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    unigrams = _pack_distinct_pairs(text_indices, hashes)
    is_same_text = text_indices[:-2] == text_indices[2:]
    trigrams = _pack_distinct_pairs(
        text_indices[2:][is_same_text], window_hashes(hashes, 3)[is_same_text]
    )

    def count_per_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, words.text_starts[:-1], dtype=np.int32)

    def repetition_ratio(distinct_pairs: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return (totals - np.bincount(distinct_pairs >> 32, minlength=len(texts))) / (
            totals + 10
        )

    # Smoothing constants in the denominators prevent extreme values for very short texts.
    raw = b" ".join([b"", *texts, b""]) + b" "
    n_letters = count_per_text(words.data != SPACE)
    class_masks = (
        np.frombuffer(raw.translate(table), np.uint8) for table in _BYTE_CLASS_TABLES
    )
    is_long = words.ends - words.starts > 4
    style_metrics = np.column_stack(
        [
            *(count_per_text(flags) / (n_letters + 20) for flags in class_masks),
            repetition_ratio(unigrams, n_words),
            repetition_ratio(trigrams, np.maximum(n_words - 2, 0)),
            np.bincount(text_indices[is_long], minlength=len(texts)) / (n_words + 3),
            1 / np.sqrt(n_words + 1),
        ]
    )
    style_rows, style_ids = np.nonzero(
        (style_metrics[:, :, None] > _STYLE_LEVELS).reshape(len(texts), -1)
    )
    pairs = np.append(
        unigrams,
        _pack_distinct_pairs(style_rows, mix64(style_ids.astype(np.uint64) + 1)),
    )
    pairs.sort(kind="stable")
    return np.divmod(pairs[is_run_start(pairs)], 1 << 32)


def _pack_distinct_pairs(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each text index and its hash's high 32 bits into one integer, sort and deduplicate."""
    pairs = np.sort(texts << 32 | (hashes >> 32).view(np.int64))
    return pairs[is_run_start(pairs)]


def _look_up_features(
    features: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_hashes, features)
    return indices, np.append(sorted_hashes, -1)[indices] == features


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    chunks = []
    for rows in iter_slices(texts):
        text_indices, features = extract_text_features(encode_utf8(texts[rows]))
        chunks.append(
            to_list_array(
                features, np.searchsorted(text_indices, np.arange(len(texts[rows]) + 1))
            )
        )
    return pa.concat_arrays(chunks)


def _select_features(examples: DataFrame) -> DataFrame:
    """Return features whose z-score (`evidence`) is at least `MIN_EVIDENCE`, highest first."""
    n, mean, variance = examples.agg(count("*"), avg("grade"), var_pop("grade")).first()
    feature_stats = (
        examples.select("grade", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("n"), F.sum("grade").alias("total"))
    )
    deviation = F.abs(col("total") - col("n") * lit(mean))
    std_error = sqrt(col("n") * (n - col("n")) / max(n, 1) * lit(variance))
    return (
        feature_stats.select(
            "feature", F.round(try_divide(deviation, std_error), 6).alias("evidence")
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "feature")
    )
