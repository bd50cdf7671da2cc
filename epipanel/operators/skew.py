"""Salted joins for skewed join keys.

Adaptive query execution splits skewed partitions based only on join input size. Here the output is
skewed too: a location on a million watchlists fans out to a million rows for each of its days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from epipanel.session import get_shuffle_partitions

ROWS_PER_SLOT = 1_000

# A table of names or headers is broadcast only if it is within both limits.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20

# Caps the size of the broadcast hot key table. Any key beyond the cap has under 1/10,000 of the
# rows, and is still joined in full, just without salting.
MAX_HOT_KEYS = 10_000


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Stops reading once past the row limit."""
    row_sizes = df.selectExpr("octet_length(string(struct(*))) AS size").limit(
        MAX_BROADCAST_ROWS + 1
    )
    n_rows, n_bytes = row_sizes.selectExpr("count(*)", "nvl(sum(size), 0)").first()
    return n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_BYTES


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the most frequent keys, each with its number of salt buckets in `_slots`."""
    return allocate_salt_buckets(
        df.groupBy(*on).agg(count("*").alias("n_rows")), on, "n_rows"
    )


def allocate_salt_buckets(
    counts: DataFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Like `find_hot_keys`, for input already aggregated to one row per key with a `count_col`."""
    max_buckets = 4 * get_shuffle_partitions(counts.sparkSession)
    return (
        counts.filter(f"{count_col} > {ROWS_PER_SLOT}")
        .orderBy(desc(count_col), *on)
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            *on,
            f"int(least(ceil({count_col} / {ROWS_PER_SLOT}), {max_buckets})) AS _slots",
        )
    )


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    *,
    salt_by: str,
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys. The result equals that of a plain join.

    Hot key rows in `skewed` are assigned to salt buckets by hashing `salt_by`, which is
    deterministic across task retries. In `other`, only hot key rows are replicated to each bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Only inner and left joins can be spread, not {how!r}")
    join_keys = list(on)
    hot = broadcast(find_hot_keys(skewed, join_keys) if hot is None else hot)
    # Rows with a null in the join key never match, so they can go to any partition.
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    salt = expr(
        f"if({has_null_key}, hash({salt_by}), pmod(hash({salt_by}), nvl(_slots, 1)))"
    )
    all_salts = expr("explode(sequence(0, nvl(_slots, 1) - 1))")
    salted = (
        skewed.join(hot, join_keys, "left").withColumn("_slot", salt).drop("_slots")
    )
    replicated = (
        other.join(hot, join_keys, "left").withColumn("_slot", all_salts).drop("_slots")
    )
    return salted.join(replicated, [*join_keys, "_slot"], how).drop("_slot")
