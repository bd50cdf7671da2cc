"""Map column names to the standard schema, based on names only and never on values."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from epipanel.layout import ALIASES

Aliases = Mapping[str, Sequence[str]]


class LayoutError(ValueError):
    """Raised when required columns are missing or column names are ambiguous."""


def normalize_name(name: str) -> str:
    """Trim and lowercase a column name, and replace each inner space with an underscore."""
    return "_".join(name.strip().lower().split(" "))


def require_distinct(names: Iterable[str]) -> None:
    """Raise a `LayoutError` listing any duplicates among the normalised names."""
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise LayoutError(
            f"Column names collide once normalised: {', '.join(duplicates)}"
        )


def resolve_standard_names(
    names: Sequence[str], aliases: Aliases = ALIASES
) -> list[str]:
    """Return each column's name in the standard schema.

    An existing standard name takes precedence. Otherwise its highest-priority alias is renamed,
    and the other aliases keep their names.
    """
    normalized = [normalize_name(name) for name in names]
    require_distinct(normalized)
    rename_map = {
        next(
            (name for name in (target, *target_aliases) if name in normalized), None
        ): target
        for target, target_aliases in aliases.items()
    }
    return [rename_map.get(name, name) for name in normalized]


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from `df`, in the order given. Reads no rows."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return `df` unchanged, or raise a `LayoutError` listing the missing columns."""
    if missing := missing_columns(df, required):
        raise LayoutError(
            f"Missing required columns: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )
    return df


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Append each missing column in `column_types` as a typed null column."""
    null_columns = {
        name: lit(None).cast(column_types[name])
        for name in missing_columns(df, column_types)
    }
    return df.withColumns(null_columns) if null_columns else df


def harmonize(
    feed: DataFrame, *, required: Iterable[str] = (), aliases: Aliases = ALIASES
) -> DataFrame:
    """Rename a feed's columns to the standard schema and append any missing standard columns.

    Columns in `required` must exist in the feed; they are never added as null columns.
    """
    renamed = require_columns(
        feed.toDF(*resolve_standard_names(feed.columns, aliases)), required
    )
    return add_missing_columns(renamed, dict.fromkeys(aliases, "string"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the position, name and type of each column."""
    columns = df.sparkSession.tvf.posexplode(
        lit([list(column) for column in df.dtypes])
    )
    return columns.selectExpr(
        "pos + 1 column_no", "col[0] column_name", "col[1] column_type"
    )
