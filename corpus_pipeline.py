"""Five-stage pipeline that converts raw documents to token IDs for training.

Each stage consumes the previous stage's output and is materialized before the next one starts.
All stages but the last preserve the input columns, including any extra ones, and empty input
produces empty output. See the operators' docstrings for edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from epipanel.llm.corpus import store
from epipanel.llm.decontamination import drop_contaminated
from epipanel.llm.jaccard_join import drop_near_duplicates
from epipanel.llm.pii import default_detector, redact_personal_data
from epipanel.llm.quality import drop_low_quality, fit_quality_model, ratings_from_flags
from epipanel.llm.tokenization import encode_texts, read_model
from epipanel.sources.catalog import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on labeled documents and drop junk or toxic ones. Null text counts as empty."""
    ratings = ratings_from_flags(load(spark, sf_dir, "labels"))
    return drop_low_quality(
        docs, fit_quality_model(load(spark, sf_dir, "documents"), ratings)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Drop null IDs."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null text never matches."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present. Null text stays null."""
    docs = redact_personal_data(docs, default_detector(spark))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `token_ids` and `n_tokens`. Null or empty text produces no tokens."""
    docs = encode_texts(docs, read_model(), output="token_ids")
    docs = docs.withColumn("token_ids", col("token_ids.ids"))
    return docs.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the tables in `sf_dir`; return filtered, redacted, tokenized documents."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
