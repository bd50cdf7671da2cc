"""Window specs and rolling aggregates for per-location time series."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, unix_date, when


def date_asc_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a per-location window ordered by ascending date. `by` adds panel partition keys."""
    return Window.partitionBy(*by, "location").orderBy("date")


def date_desc_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a per-location window ordered by descending date."""
    return Window.partitionBy(*by, "location").orderBy(desc("date"))


def date_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-location window spanning `start` to `end` calendar days from the current row."""
    return (
        Window.partitionBy("location")
        .orderBy(unix_date("date"))
        .rangeBetween(start, end)
    )


def rolling_mean(column: str, window: WindowSpec, min_values: int = 1) -> Column:
    """Average the non-null values in the window; null if there are fewer than `min_values`."""
    return _require_min_values(avg(column).over(window), column, window, min_values)


def rolling_sum(column: str, window: WindowSpec, min_values: int = 1) -> Column:
    """Sum the non-null values in the window; null if there are fewer than `min_values`."""
    return _require_min_values(F.sum(column).over(window), column, window, min_values)


def _require_min_values(
    result: Column, column: str, window: WindowSpec, min_values: int
) -> Column:
    if min_values <= 1:
        return result
    return when(count(column).over(window) >= min_values, result)
