"""Predefined queries that apply each corpus operator to an entire landed table.

Most return counts and digests instead of text, so two runs can be compared cheaply. Call the
operators directly to get the texts and spans.
"""

from pyspark.sql import DataFrame, SparkSession

from epipanel.llm.decontamination import find_contamination
from epipanel.llm.jaccard_join import find_near_duplicate_groups
from epipanel.llm.lsh_forest import find_nearest_neighbors
from epipanel.llm.pii import default_detector, find_personal_data
from epipanel.llm.quality import fit_quality_model, ratings_from_flags, score_quality
from epipanel.llm.suffix_dedup import remove_repeated_bytes
from epipanel.llm.tokenization import encode_texts, read_model
from epipanel.llm.window_dedup import remove_repeated_windows
from epipanel.sources.catalog import load


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking at Jaccard similarity >= 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing all copies of repeated 200-byte substrings."""
    deduplicated = remove_repeated_bytes(
        load(spark, data_dir, "documents"), keep_first=False
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats after removing all copies of repeated 35-word windows."""
    deduplicated = remove_repeated_windows(load(spark, data_dir, "documents"))
    normalized_text = r"trim(regexp_replace(text, r'\s{2,}|[\t-\r]', ' '))"
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 toxic, 1 low quality, 2 high) and `keep` flag."""
    docs = load(spark, data_dir, "documents")
    model = fit_quality_model(docs, ratings_from_flags(load(spark, data_dir, "labels")))
    return score_quality(docs, model).select("doc_id", "quality.*")


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids, with library parity and round-trip checks."""
    encoded = encode_texts(
        load(spark, data_dir, "documents"), read_model(model_path), verify=True
    )
    return encoded.select("doc_id", "tokens.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids AS token_ids",
        "parity",
        "round_trip",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule-confirmed emails, IPs, cards and phones per document, and list all PII spans."""
    detections = find_personal_data(
        load(spark, data_dir, "documents"), default_detector(spark)
    )
    serialize_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_exprs = (
        f"bigint(size(filter(pii, s -> s.is_certain AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return detections.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans('filter(pii, s -> s.is_certain)')}, 256) AS base_sha256",
        f"{serialize_spans('pii')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors by cosine for each embedding whose id is divisible by 50."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbors(vectors, vectors.filter("vec_id % 50 = 0"))
