"""Exporting payment lines as text files that can be loaded again without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import EXPORT_HEADERS, LEDGER_COLUMNS

_FORMAT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What an unquoted empty field reads as before it becomes null. As no text holds this character, none is mistaken for null.
MISSING = "\ufdd0"


def export_payments(lines: DataFrame, path: str, file_lines: int = 1_000_000) -> DataFrame:
    """Write `lines` (see `filter_payments`) under `path` as comma-separated UTF-8; return them as read back.

    Each file starts with the public export's headers. Values are the stored text: nothing
    is trimmed, rounded or formatted. A null is an empty field, an empty text a quoted one.
    Line breaks within fields keep a file from being read in parts, so none holds more than
    `file_lines` lines. There is a file even if there are no lines.
    """
    rows = lines.select(*[F.col(c).alias(EXPORT_HEADERS[c]) for c in LEDGER_COLUMNS])
    rows.write.options(**_FORMAT, emptyValue='""', maxRecordsPerFile=file_lines).csv(path)
    return read_exported(lines.sparkSession, path, lines.select(*LEDGER_COLUMNS).schema)


def read_exported(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The lines of files written by `export_payments`."""
    return spark.read.options(**_FORMAT, multiLine=True, nullValue=MISSING, emptyValue="").schema(schema).csv(path)
