"""Column names, table schemas and export header spellings of the payments ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# The six columns of one invoice line, in table order.
LEDGER_COLUMNS = ("payment_date", "buyer", "vendor", "category", "invoice_no", "amount")

# A spending series is one buyer paying one vendor under one expense category.
SERIES_KEYS = ("buyer", "vendor", "category")

# Dimensions a user can filter or drill by; the invoice number can only be a drill child.
NAME_DIMENSIONS = ("buyer", "vendor", "category")
DRILL_CHILDREN = ("buyer", "vendor", "category", "invoice_no")

# Label given to lines without a category in spending reports.
EMPTY_CATEGORY = "(empty)"

# Partition value for lines that carry no payment date and no file window.
UNDATED_MONTH = "__undated__"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("payment_date", T.DateType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)

# Parsed lines carry the amount as a number.
PARSED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

YEARLY_COLUMNS = ("year", "buyer", "vendor", "category", "actual_real")

FLAGGED_COLUMNS = (
    "year",
    "buyer",
    "vendor",
    "category",
    "actual_real",
    "prior_real",
    "yoy_real_change",
    "yoy_real_pct",
    "abs_change_real",
    "direction",
    "anomaly_score",
)

# Header of each payment column in the public export, in the export's own spelling.
EXPORT_HEADERS = {
    "payment_date": "Dags.greiðslu",
    "buyer": "Kaupandi",
    "vendor": "Birgi",
    "category": "Tegund",
    "invoice_no": "Númer reiknings",
    "amount": "Upphæð línu",
}

# Columns a data file must have a header for, in the order missing ones are reported.
REQUIRED_COLUMNS = ("payment_date", "amount", "buyer", "category")


def header_spellings(header: str) -> list[str]:
    """The accepted spellings of one export header, in order of preference.

    Exports reach us as written, as UTF-8 bytes misread as Latin-1, or with every
    non-ASCII letter replaced by a question mark.
    """
    misread = header.encode("utf-8").decode("latin-1")
    masked = "".join(ch if ord(ch) < 128 else "?" for ch in header)
    out = []
    for spelling in (header, misread, masked):
        if spelling not in out:
            out.append(spelling)
    return out
