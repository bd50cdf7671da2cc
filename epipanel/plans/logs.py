"""Log job results without collecting a table of unknown size to the driver."""

import logging

from pyspark.sql import DataFrame

MAX_LOGGED_ROWS = 20

logger = logging.getLogger("epipanel")


def log_rows(df: DataFrame, title: str, level: int = logging.INFO) -> None:
    """Log up to `MAX_LOGGED_ROWS` rows of a stored table, noting if the output is truncated."""
    if not logger.isEnabledFor(level):
        return
    rows = df.take(MAX_LOGGED_ROWS + 1)
    for row in rows[:MAX_LOGGED_ROWS]:
        logger.log(
            level,
            "%s: %s",
            title,
            ", ".join(f"{k}={v}" for k, v in row.asDict().items()),
        )
    if len(rows) > MAX_LOGGED_ROWS:
        logger.log(level, "%s: there are more in the stored table", title)
