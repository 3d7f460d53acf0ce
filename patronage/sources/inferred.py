"""Schema inference for exports without a declared schema.

A single scan tests every value of every column against each candidate type. A column is assigned
a type only if all of its values parse, and otherwise remains a string, so no data is lost. The date
and amount columns must be typed: they use the type that parses the most values, and lines with
unparseable values are rejected with a reason. Columns are resolved from each file's own header.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    get,
    isnull,
    least,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    transform,
    when,
)

from patronage.config import ColumnRoles
from patronage.frames import collect_bounded
from patronage.functions.fields import is_missing, is_fully_parsed, matches
from patronage.sources.export import (
    ExportLayout,
    get_first_field_error,
    parse_file_headers,
    is_blank_or_header,
)
from patronage.sources.lines import LINE_KEY
from patronage.sources.scratch import materialize

MAX_HEADERS = 1000
ADDED_COLUMNS = (*LINE_KEY, "raw_line", "reason", "status")

_TIME_PATTERN = r"(?:[ T]([0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?))?"


@dataclass(frozen=True)
class FieldType:
    """A parsing rule: a target SQL type, a regex to match and an optional regex replacement."""

    name: str
    sql_type: str
    pattern: str
    rewrite: str | None = None

    def read(self, text: Column) -> Column:
        """Parse ``text`` as this type, returning null for invalid values."""
        matched = when(matches(text, self.pattern), text)
        if self.rewrite:
            matched = regexp_replace(matched, rf"\A{self.pattern}\z", self.rewrite)
        return matched.try_cast(self.sql_type)


_YEAR = "([0-9]{4})"
_MONTH = "(1[0-2]|0?[1-9])"
_DAY = "(3[01]|[12][0-9]|0?[1-9])"


def _make_date_type(name: str, parts: Sequence[str], iso_template: str) -> FieldType:
    return FieldType(
        name, "timestamp_ntz", "[-/.]".join(parts) + _TIME_PATTERN, f"{iso_template} $4"
    )


TEXT = FieldType("text", "string", "(?s).*")
INTEGER = FieldType("integer", "bigint", "[-+]?[0-9]{1,19}")

# Listed in order of preference, to break ties between types that parse the same number of values.
NUMERIC_TYPES = (
    INTEGER,
    FieldType("amount", "decimal(18,2)", r"[-+]?[0-9]{1,16}(\.[0-9]{1,2})?"),
    FieldType("decimal", "decimal(28,8)", r"[-+]?[0-9]{1,20}(\.[0-9]{1,8})?"),
    FieldType("double", "double", r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"),
)
DATE_TYPES = (
    _make_date_type("year-month-day", (_YEAR, _MONTH, _DAY), "$1-$2-$3"),
    _make_date_type("month-day-year", (_MONTH, _DAY, _YEAR), "$3-$1-$2"),
    _make_date_type("day-month-year", (_DAY, _MONTH, _YEAR), "$3-$2-$1"),
)
CANDIDATE_TYPES = (
    *NUMERIC_TYPES,
    *DATE_TYPES,
    FieldType("boolean", "boolean", "(?i:true|false)"),
)


def parse_text_columns(
    lines_df: DataFrame, roles: ColumnRoles
) -> tuple[list[str], DataFrame]:
    """Return the column names across all files, and each data line's ``texts`` in that order.

    A line is flagged ``misshapen`` if its quoting is invalid or its field count differs from its
    header's. This also sets ``fault``, unless the role columns come first and so cannot have been
    shifted by an unescaped comma.
    """
    layout = ExportLayout(roles, quoted=True)
    headers_df = parse_file_headers(lines_df, layout)
    header_counts_df = (
        headers_df.dropna().groupBy("names").count().orderBy(desc("count"), "names")
    )
    header_rows = collect_bounded(header_counts_df, MAX_HEADERS, "different headers")
    names = list(dict.fromkeys(name for row in header_rows for name in row.names))
    if not names:
        raise ValueError(
            f"every header repeats a name or lacks one of {astuple(roles)}"
        )
    lowercase_names = [name.lower() for name in (*names, *ADDED_COLUMNS)]
    if len(set(lowercase_names)) < len(lowercase_names):
        raise ValueError(
            f"column names must differ from each other and from {ADDED_COLUMNS}"
        )

    def get_field_text(name: Column) -> Column:
        return layout.text_of(
            get("fields", array_position("names", name).cast("int") - 1)
        )

    raw_fields = col("fields")
    role_names = sorted(astuple(roles))
    has_invalid_structure = ~is_fully_parsed(raw_fields, col("raw_line")) | (
        size(raw_fields) != size("names")
    )
    leading_names = F.slice("names", 1, least(size(raw_fields), lit(len(role_names))))
    is_malformed = has_invalid_structure & (
        sort_array(leading_names) != lit(role_names)
    )
    error = when(isnull("names"), "bad_header").when(is_malformed, "malformed")
    texts = when(isnull("fault"), transform(lit(names), get_field_text))
    return names, materialize(
        lines_df.join(headers_df, "file", "left")
        .filter(~is_blank_or_header())
        .withColumn("fields", layout.split(col("raw_line")))
        .withColumns({"misshapen": has_invalid_structure, "fault": error})
        .select(*LINE_KEY, "raw_line", "misshapen", "fault", texts.alias("texts"))
    )


def infer_types(
    names: Sequence[str], text_df: DataFrame, roles: ColumnRoles
) -> dict[str, FieldType]:
    """Infer the type of each column from ``parse_text_columns``, using all of its values."""

    def select_type(name: str, value_count: int, *parsed_counts: int) -> FieldType:
        counts_by_type = dict(zip(CANDIDATE_TYPES, parsed_counts))
        if name in (roles.date, roles.amount):
            return max(
                DATE_TYPES if name == roles.date else NUMERIC_TYPES,
                key=counts_by_type.get,
            )
        candidates = (
            [INTEGER] if name in (roles.customer, roles.basket) else CANDIDATE_TYPES
        )
        return next(
            (
                field_type
                for field_type in candidates
                if counts_by_type[field_type] == value_count > 0
            ),
            TEXT,
        )

    text = col("text")
    counts_df = (
        text_df.select(posexplode("texts").alias("position", "text"))
        .filter(~is_missing(text))
        .groupBy("position")
        .agg(
            count(text),
            *(count(field_type.read(text)) for field_type in CANDIDATE_TYPES),
        )
    )
    counts = {i: row for i, *row in collect_bounded(counts_df, len(names), "columns")}
    zero_counts = [0] * (1 + len(CANDIDATE_TYPES))
    return {
        name: select_type(name, *counts.get(i, zero_counts))
        for i, name in enumerate(names)
    }


def read_typed(
    text_df: DataFrame, types: Mapping[str, FieldType], roles: ColumnRoles
) -> DataFrame:
    """Cast each row from ``parse_text_columns`` to ``types`` and include the ``ADDED_COLUMNS``.

    ``rejected`` lines get a ``reason``. ``raw_line`` is kept for rejected and ``misshapen`` lines.
    """
    text_cols = {name: get("texts", i) for i, name in enumerate(types)}
    typed_cols = {
        name: types[name].read(when(~is_missing(text), text))
        for name, text in text_cols.items()
    }
    role_cols = (
        [columns[name] for name in astuple(roles)]
        for columns in (text_cols, typed_cols)
    )
    is_rejected = col("reason").isNotNull()
    return text_df.withColumn(
        "reason", coalesce("fault", get_first_field_error(*role_cols))
    ).select(
        *LINE_KEY,
        *(value.alias(name) for name, value in typed_cols.items()),
        when(is_rejected | col("misshapen"), col("raw_line")).alias("raw_line"),
        "reason",
        when(is_rejected, "rejected").otherwise("accepted").alias("status"),
    )


def read_inferred(lines_df: DataFrame, roles: ColumnRoles = ColumnRoles()) -> DataFrame:
    """Read numbered export lines, taking names from the headers and types from the values."""
    names, text_df = parse_text_columns(lines_df, roles)
    return read_typed(text_df, infer_types(names, text_df, roles), roles)
