"""Keeping rows that cannot match out of a join's shuffle.

The keys of the join's smaller side go into a Bloom filter, a table of 64-bit words that is
broadcast. Its size is bounded: with more keys it lets more rows through, and never loses a match.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_WORD = 4
MAX_WORDS = 1 << 20


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a match in `keys`, and the others, which have none.

    `keys` is counted by a job of its own, so pass stored rows.
    """
    # Equal values hash alike only within one type, so both sides are cast to a common one.
    common = rows.select(*on).union(keys.select(*on)).schema
    digest = xxhash64(*(col(key.name).cast(key.dataType) for key in common))
    n_words = min(keys.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    bits = (
        expr(f"shiftleft(1L, int(shiftright(_digest, {at}) & 63))")
        for at in (0, 6, 12, 18)
    )
    place = {
        "_word": pmod(shiftright("_digest", 24), lit(n_words)),
        "_bits": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }

    def placed(table: DataFrame) -> DataFrame:
        return table.withColumn("_digest", digest).withColumns(place)

    words = (
        placed(keys)
        .groupBy(col("_word").alias("_at"))
        .agg(bit_or("_bits").alias("_set"))
    )
    marked = placed(rows).join(broadcast(words), expr("_word = _at"), "left")
    may_match = expr("(nvl(_set, 0) & _bits) = _bits")
    added = ("_digest", *place, "_at", "_set")
    return marked.filter(may_match).drop(*added), marked.filter(~may_match).drop(*added)
