"""Parse and validate the lines of a point-of-sale CSV export against a layout.

Spark's CSV parser cannot report why a line is malformed, applies one header to all files, treats
repeated headers as data and parses dates and numbers leniently. Files are therefore read as text,
and the fields are split and validated with built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    isnull,
    lit,
    size,
    transform,
    trim,
    when,
)

from patronage.config import ColumnRoles
from patronage.frames import pushdown_barrier
from patronage.functions import fields
from patronage.sources.lines import LINE_KEY, cache_file_metadata

ROLE_NAMES = ("customer", "date", "basket", "amount")
TYPED_COLUMNS = ("customer_no", "transaction_date", "basket_id", "item_net_amount")


@dataclass(frozen=True)
class ExportLayout:
    """File format options for an export.

    Attributes:
        roles: names of the customer, date, basket and amount columns.
        columns: column names in file order, at least up to the last role column. If set, files
            need no header. If empty, the first line of each file is used as its header.
        line_break: line separator. Defaults to any of LF, CR and CRLF.
        quoted: whether fields are quoted as in RFC 4180. Otherwise every comma is a delimiter.
        text_ids: whether to keep customer and basket IDs as strings, preserving leading zeros.
        date_format: the order of ``yyyy``, ``MM`` and ``dd``, and the separators between them.
    """

    roles: ColumnRoles = ColumnRoles()
    columns: tuple[str, ...] = ()
    line_break: str | None = None
    quoted: bool = False
    text_ids: bool = False
    date_format: str = fields.ISO_DATE

    def __post_init__(self) -> None:
        missing = [name for name in astuple(self.roles) if name not in self.columns]
        if self.columns and missing:
            raise ValueError(f"the declared columns {self.columns} lack {missing}")
        fields.date_pattern(self.date_format)

    def split(self, line: Column) -> Column:
        """Split a line into raw fields."""
        if self.quoted:
            return fields.split_quoted(line)
        return F.split(line, ",", len(self.columns) + 1 if self.columns else -1)

    def text_of(self, field: Column) -> Column:
        """Strip quotes and surrounding spaces from a field."""
        return fields.unquote_field(field) if self.quoted else fields.strip_field(field)

    def parse(
        self, customer: Column, date: Column, basket: Column, amount: Column
    ) -> list[Column]:
        """Parse the four role columns into typed values."""
        if not self.text_ids:
            customer = fields.parse_id(customer)
            basket = fields.parse_id(basket)
        timestamp = fields.parse_time(date, self.date_format)
        return [customer, timestamp, basket, fields.parse_amount(amount)]


def parse_file_headers(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Return each ``file`` with its first line (``header``) and parsed column ``names``.

    The input lines must be numbered. ``names`` is null if the header has invalid quoting, has
    duplicate names or is missing a role column.
    """
    raw_fields = layout.split(col("header"))
    names = col("names")
    is_valid = (
        fields.is_fully_parsed(raw_fields, col("header"))
        & (array_distinct(names) == names)
        & (size(array_except(lit(list(astuple(layout.roles))), names)) == 0)
    )
    return cache_file_metadata(
        lines_df.filter("line_no = 1")
        .selectExpr("file", "raw_line AS header")
        .withColumn("names", transform(raw_fields, layout.text_of))
        .withColumn("names", when(is_valid, names))
    )


def is_blank_or_header() -> Column:
    """Return a predicate matching lines that are blank or equal to their file's ``header``."""
    return (trim("raw_line") == "") | col("raw_line").eqNullSafe(col("header"))


def get_first_field_error(
    text_cols: Sequence[Column], typed_cols: Sequence[Column]
) -> Column:
    """Return the first error in the four role columns, or null. Only the amount is optional."""
    errors = (
        when(
            fields.is_missing(text), None if name == "amount" else f"missing_{name}"
        ).when(value.isNull(), f"bad_{name}")
        for name, text, value in zip(ROLE_NAMES, text_cols, typed_cols)
    )
    return coalesce(*errors)


def _extract_role_fields(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Extract role fields as text and set ``verdict`` for skipped or structurally invalid lines."""
    raw_fields = col("fields")
    line = col("raw_line")
    roles = astuple(layout.roles)
    if layout.columns:
        positions = [lit(layout.columns.index(name)) for name in roles]
        is_header = layout.text_of(get(raw_fields, 0)) == layout.columns[0]
        verdict = when((trim(line) == "") | is_header, "skipped")
        is_malformed = ~fields.is_fully_parsed(raw_fields, line)
    else:
        lines_df = lines_df.join(parse_file_headers(lines_df, layout), "file", "left")
        positions = [array_position("names", name).cast("int") - 1 for name in roles]
        verdict = when(is_blank_or_header(), "skipped").when(
            isnull("names"), "bad_header"
        )
        is_malformed = ~fields.is_fully_parsed(raw_fields, line) | (
            size(raw_fields) != size("names")
        )
    if layout.quoted:
        verdict = verdict.when(is_malformed, "malformed")
    verdict = verdict.when(size(raw_fields) <= greatest(*positions), "too_few_fields")
    text_cols = (layout.text_of(get(raw_fields, position)) for position in positions)
    return lines_df.withColumn("fields", layout.split(line)).select(
        *LINE_KEY,
        line,
        verdict.alias("verdict"),
        *(text.alias(name) for text, name in zip(text_cols, ROLE_NAMES)),
    )


def classify_lines(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Assign each line a ``status``: ``accepted``, ``rejected`` or ``skipped``.

    Accepted lines get the four typed columns. Rejected lines keep their ``raw_line`` and get the
    first ``reason`` that applies. Blank lines and headers are skipped anywhere in a file.
    Unless the layout declares its columns, the lines must be numbered.
    """
    text_cols, typed_cols = (
        [col(name) for name in names] for names in (ROLE_NAMES, TYPED_COLUMNS)
    )
    verdict = coalesce(
        "verdict", get_first_field_error(text_cols, typed_cols), lit("accepted")
    )
    is_rejected = "verdict NOT IN ('accepted', 'skipped')"
    parsed_df = _extract_role_fields(lines_df, layout).withColumns(
        dict(zip(TYPED_COLUMNS, layout.parse(*text_cols)))
    )
    return parsed_df.withColumn("verdict", verdict).selectExpr(
        *LINE_KEY,
        pushdown_barrier(
            *(
                f"if(verdict = 'accepted', {name}, NULL) AS {name}"
                for name in TYPED_COLUMNS
            ),
            f"if({is_rejected}, raw_line, NULL) AS raw_line",
            f"if({is_rejected}, verdict, NULL) AS reason",
            f"if({is_rejected}, 'rejected', verdict) AS status",
        ),
    )


def get_accepted_lines(classified_df: DataFrame) -> DataFrame:
    """Return the accepted lines as a typed transaction log."""
    return classified_df.filter("status = 'accepted'").select(*LINE_KEY, *TYPED_COLUMNS)


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    return classified_df.filter("status = 'rejected'").select(
        *LINE_KEY, "raw_line", "reason"
    )
