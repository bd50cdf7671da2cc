"""Parse and harmonize a stream of CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from epipanel.layout import STANDARD_COLUMNS
from epipanel.sources.feed_copies import harmonize_lines, parse_headers
from epipanel.streaming.runner import start

_LINE_SCHEMA = {"file_id": "bigint", "line_no": "bigint", "status": "string"}
_TABLE_SCHEMAS = {
    "raw": _LINE_SCHEMA | dict.fromkeys(STANDARD_COLUMNS, "string"),
    "quarantine": _LINE_SCHEMA | {"line_text": "string"},
}


def validate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return non-empty lines with the standard columns and a `status`: ok, malformed or bad_header.

    A line is marked bad_header if its file is unknown or the file's header cannot be harmonized.
    """
    status_expr = """CASE WHEN width IS NULL OR header_problem IS NOT NULL THEN 'bad_header'
                     WHEN is_malformed THEN 'malformed'
                     ELSE 'ok' END AS status"""
    harmonized = harmonize_lines(lines, parse_headers(files), STANDARD_COLUMNS, "left")
    return harmonized.selectExpr(
        "file_id", "line_no", "line_text", status_expr, *STANDARD_COLUMNS
    )


class LineIngest:
    """Appends valid lines to the `raw` table and the text of invalid lines to `quarantine`.

    Both tables use Spark's file sink, which guarantees exactly-once writes across restarts.
    """

    def __init__(self, files: DataFrame, folder: str) -> None:
        self.files, self.folder = files, folder

    def start(self, lines: DataFrame, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume the streaming queries for both tables."""
        validated = validate_lines(self.files, lines)
        outputs = {
            "raw": validated.filter("status = 'ok'"),
            "quarantine": validated.filter("status != 'ok'"),
        }
        queries = []
        for table_name, df in outputs.items():
            writer = df.select(*_TABLE_SCHEMAS[table_name]).writeStream.format(
                "parquet"
            )
            writer = writer.option("path", f"{self.folder}/{table_name}")
            queries.append(
                start(writer, f"{self.folder}/checkpoint/{table_name}", every)
            )
        return queries

    def read(self, table_name: str) -> DataFrame:
        """Read the committed rows of `raw` or `quarantine`."""
        schema = ", ".join(
            f"{column} {data_type}"
            for column, data_type in _TABLE_SCHEMAS[table_name].items()
        )
        return self.files.sparkSession.read.schema(schema).parquet(
            f"{self.folder}/{table_name}"
        )
