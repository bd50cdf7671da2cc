"""Detection of spelling variants that exact matching treats as different locations."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, pandas_udf, regexp_replace, upper

from epipanel.functions.parsing import parse_name
from epipanel.operators.skew import allocate_salt_buckets, salted_join
from epipanel.operators.watchlists import per_list


def folded(name: Column) -> Column:
    """Normalise a name into a match key that ignores accents, case and Unicode form."""

    # Spark has no Unicode normalisation, so this step needs a Python UDF. Use it on distinct names.
    @pandas_udf("string")
    def normalize_nfd(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFD")

    return upper(regexp_replace(normalize_nfd(name), r"\p{M}", ""))


def count_spellings(feed: DataFrame) -> DataFrame:
    """Return each trimmed location name in a feed with its row count and `folded` match key."""
    by_location = feed.groupBy(parse_name("location").alias("location"))
    spelling_counts = by_location.agg(count("*").alias("n_rows")).dropna()
    return spelling_counts.withColumn("folded", folded(col("location")))


def get_canonical_spellings(spelling_counts: DataFrame) -> DataFrame:
    """Return the most frequent spelling for each `folded` key, breaking ties by ascending name.

    Expects the output of `count_spellings`.
    """
    return spelling_counts.groupBy("folded").agg(
        expr("min(struct(-n_rows, location)).location AS usual_spelling"),
        expr("max(n_rows) AS usual_rows"),
        expr("count(*) AS n_spellings"),
    )


def find_name_variants(spelling_counts: DataFrame) -> DataFrame:
    """Find the names from `count_spellings` that differ from their canonical spelling."""
    canonical = get_canonical_spellings(spelling_counts).where("n_spellings > 1")
    hot_keys = allocate_salt_buckets(canonical, ["folded"], "n_spellings")
    return (
        salted_join(
            spelling_counts, canonical, ["folded"], salt_by="location", hot=hot_keys
        )
        .where("location != usual_spelling")
        .select("location", "n_rows", "usual_spelling", "usual_rows")
    )


def find_noncanonical_entries(
    watchlists: DataFrame, spelling_counts: DataFrame
) -> DataFrame:
    """Find watchlist entries that are not a canonical spelling, and add a `suggestion`.

    These entries match either no rows or only the few with the same misspelling. `reason` is
    `padded`, `other_spelling` or, when there is no suggestion, `unknown`.
    """
    entries = (
        watchlists.select("location")
        .distinct()
        .withColumn("name", parse_name("location"))
    )
    with_match_key = entries.withColumn("folded", folded(col("name")))
    reason = """CASE WHEN usual_spelling IS NULL THEN 'unknown'
                     WHEN usual_spelling = name THEN 'padded'
                     ELSE 'other_spelling' END AS reason"""
    noncanonical = (
        with_match_key.join(get_canonical_spellings(spelling_counts), "folded", "left")
        .where("location IS DISTINCT FROM usual_spelling")
        .selectExpr("location", reason, "usual_spelling AS suggestion")
    )
    return per_list(noncanonical, watchlists).select("list_id", *noncanonical.columns)
