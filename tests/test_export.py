"""Tests for ingesting export files with a declared layout or an inferred schema.

All test data is synthetic, including the deliberately malformed lines.
"""

import csv
import gzip
import re
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from patronage.config import ColumnRoles
from patronage.frames import create_local_df
from patronage.plans.ingest import UnreadableDateError, ingest_export, load_log
from patronage.plans.job_config import JobConfig
from patronage.queries import jobs
from patronage.queries.inputs import EXPORT_LAYOUT
from patronage.session import session_setting
from patronage.sources import inferred
from patronage.sources.export import (
    ExportLayout,
    get_accepted_lines,
    get_rejected_lines,
)
from patronage.sources.lines import archive_to_lines, read_lines
from patronage.sources.store import read_table
from patronage.sources.tables import SCHEMAS
from patronage.streaming.ingest import ExportIngest
from patronage.streaming.landing import read_export_lines
from tests import awkward
from tests.helpers import assert_same_table, collect_by_key, make_lines
from tests.planted import HEADER

EXPECTED_ROW = (7, datetime(2024, 1, 25), 9, Decimal("1.50"))
CUSTOM_ROLES = ColumnRoles(customer="card", date="day", basket="receipt", amount="net")


def prepare_export_job(folder, text: str, **options) -> JobConfig:
    (folder / "till.csv").write_bytes(text.encode())
    return JobConfig(str(folder / "till.csv"), str(folder / "output"), **options)


def make_export_lines(spark, *lines: str):
    rows = [("till.csv", line_no, line) for line_no, line in enumerate(lines, start=1)]
    return archive_to_lines(create_local_df(spark, rows, SCHEMAS["transaction_export"]))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    content = "\n".join(map(str, range(1, 501))).encode()
    (tmp_path / "till 1+ü%.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 300):
        lines = read_lines(spark, str(tmp_path), numbered=True).toPandas()
    assert lines.file_name.value_counts().to_dict() == {
        "till 1+ü%.csv": 500,
        "packed.csv.gz": 500,
    }
    assert (lines.line_no == lines.raw_line.astype(int)).all()


def test_handles_bom_and_crlf_line_endings(spark, tmp_path):
    config = prepare_export_job(tmp_path, f"\ufeff{HEADER}\r\n7,2024-01-25,9,1.5\r\n")
    assert sorted(row.status for row in ingest_export(spark, config).collect()) == [
        "accepted",
        "skipped",
    ]


def test_splits_only_on_declared_line_separator(spark, tmp_path):
    config = prepare_export_job(
        tmp_path, "7,2024-01-25,9,1.5,green\rtea\n", layout=EXPORT_LAYOUT
    )
    assert [row.status for row in ingest_export(spark, config).collect()] == [
        "accepted"
    ]


@pytest.mark.parametrize(
    "columns",
    [("shop", "net", "day", "card", "receipt"), ()],
    ids=["declared", "from the header"],
)
def test_resolves_role_columns_in_any_position(spark, tmp_path, columns):
    layout = ExportLayout(CUSTOM_ROLES, columns)
    text = "shop,net,day,card,receipt,note\nA,1.5,2024-01-25,7,9,x\nA,1.5,2024-01-25,7"
    config = prepare_export_job(tmp_path, text, layout=layout, number_lines=True)
    assert load_log(spark, config).collect() == [EXPECTED_ROW]
    quarantine_df = get_rejected_lines(read_table(spark, config.path("log")))
    assert quarantine_df.collect() == [
        ("till.csv", 3, "A,1.5,2024-01-25,7", "too_few_fields")
    ]


def test_layout_requires_all_role_columns():
    with pytest.raises(ValueError, match="Basket_id"):
        ExportLayout(columns=("Customer_no", "Transaction_date", "item_net_amount"))


@pytest.mark.parametrize("date_format", ["dd/MM/yy", "yyyy-MM-dd HH", "dd/dd/yyyy"])
def test_date_format_requires_year_month_and_day(date_format):
    with pytest.raises(ValueError, match="date format"):
        ExportLayout(date_format=date_format)


def test_resolves_columns_from_each_file_header_in_batch_and_streaming(spark, tmp_path):
    file_contents = {
        "a.csv": f"{HEADER}\n7,2024-01-25,9,1.5,tea",
        "b.csv": "Basket_id,Transaction_date,Customer_no,item_net_amount\n9,2024-01-25,7,1.5",
        "c.csv": "Basket_id,Transaction_date,Card,item_net_amount\n9,2024-01-25,7,1.5",
    }
    (landing_dir := tmp_path / "landing").mkdir()
    for name, text in file_contents.items():
        (landing_dir / name).write_text(text)
    batch_df = ingest_export(
        spark, JobConfig(str(landing_dir), str(tmp_path / "batch"))
    )
    streaming_job = ExportIngest(spark, str(tmp_path / "stream"))
    assert_same_table(
        streaming_job.catch_up(read_export_lines(spark, str(landing_dir))), batch_df
    )
    accepted_rows = sorted(get_accepted_lines(batch_df).collect())
    assert accepted_rows == [("a.csv", 2, *EXPECTED_ROW), ("b.csv", 2, *EXPECTED_ROW)]
    assert get_rejected_lines(batch_df).collect() == [
        ("c.csv", 2, "9,2024-01-25,7,1.5", "bad_header")
    ]


def test_partner_layout_parses_valid_lines_and_reports_rejection_reasons(
    spark, tmp_path
):
    header = 'note, Basket_id ,"Customer_no",Transaction_date,item_net_amount'
    day = datetime(2024, 2, 1)
    amount = Decimal("1.50")
    expected_by_line = {
        '"tea, ""green""",T-1,007,01/02/2024,1.5': ("007", day, "T-1", amount),
        '5" pot," T,1 ", kd-ü ,01/02/2024 07:00:00,NA': (
            "kd-ü",
            day.replace(hour=7),
            "T,1",
            None,
        ),
        ',"a""b",null,01/02/2024,"1.50"': ("null", day, 'a"b', amount),
        '"open,T-1,7,01/02/2024,1': "malformed",
        '"shut"x,T-1,7,01/02/2024,1': "malformed",
        "tea,T-1,7,01/02/2024,1,50": "malformed",
        "tea,T-1,7": "malformed",
        "tea,,NULL,,x": "missing_customer",
        "tea,,7,NaN,x": "missing_date",
        "tea,,7,2024-02-01,x": "bad_date",
        "tea,T-1,7,02/13/2024,1": "bad_date",
        "tea,T-1,7,29/02/2023,1": "bad_date",
        'tea," ",7,01/02/2024,x': "missing_basket",
        'tea,T-1,7,01/02/2024,"1,50"': "bad_amount",
    }
    rows = [
        ("a", *row)
        for row in enumerate([header, *expected_by_line, "  ", header], start=1)
    ]
    valid_line = next(iter(expected_by_line))
    rows += [
        ("b", 1, f"note,{header}"),
        ("b", 2, f"x,{valid_line}"),
        ("headless", 2, valid_line),
    ]
    table = create_local_df(spark, rows, SCHEMAS["partner_export"]).toArrow()
    result_df = jobs.csv_layout_ingest(
        spark, awkward.write_tables(tmp_path, {"partner_export": table})
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        (
            (None, None, None, None, expected)
            if isinstance(expected, str)
            else (*expected, None)
        )
        for expected in [*expected_by_line.values(), "bad_header", "bad_header"]
    ]


def parse_with_csv_module(header: str, line: str) -> tuple | None:
    """Parse a partner line into (customer, timestamp, basket, amount), or return None if invalid."""
    try:
        names, values = (
            next(csv.reader([text], strict=True)) for text in (header, line)
        )
        fields = {
            name: text.strip(" ")
            for name, text in zip(names, values, strict=True)
            if text.strip(" ") not in ("", "NA", "NaN", "NULL")
        }
        padded_date = f"{fields['Transaction_date'].replace('T', ' ')} 00:00:00"
        timestamp = datetime.strptime(padded_date[:19], "%d/%m/%Y %X")
        amount = fields.get("item_net_amount")
        if amount and not re.fullmatch(r"-?\d{1,10}(\.\d\d?)?", amount):
            return None
        return (
            fields["Customer_no"],
            timestamp,
            fields["Basket_id"],
            amount and Decimal(amount),
        )
    except (csv.Error, KeyError, ValueError):
        return None


def test_partner_export_parsing_matches_csv_module(spark, data_dir):
    table = pq.read_table(f"{data_dir}/partner_export.parquet").to_pydict()
    lines = dict(zip(zip(table["file_name"], table["line_no"]), table["raw_line"]))
    parsed = {
        key: parse_with_csv_module(lines[key[0], 1], line)
        for key, line in lines.items()
    }
    accepted_df = jobs.csv_layout_ingest(spark, data_dir).where("reason IS NULL")
    actual = {
        key: row[2:-1]
        for key, row in collect_by_key(accepted_df, "file_name", "line_no").items()
    }
    assert actual == {key: values for key, values in parsed.items() if values}
    assert len(actual) > 0.9 * len(lines)


@pytest.mark.parametrize("input_format", ["csv", "inferred_csv"])
def test_strict_load_fails_on_invalid_date_and_preserves_previous_log(
    spark, tmp_path, input_format
):
    valid_prefix = f"{HEADER}\n7,2024-01-25,9,1.5,"
    options = {"input_format": input_format}
    ingest_export(
        spark,
        prepare_export_job(
            tmp_path, f"{valid_prefix}\n7,NA,9,1,", strict=True, **options
        ),
    )
    config = prepare_export_job(
        tmp_path, f"{valid_prefix}\n7,25/01/2024,9,1.5,", strict=True, **options
    )
    with pytest.raises(UnreadableDateError, match="till.csv, line 3.*25/01/2024"):
        ingest_export(spark, config)
    assert (
        get_rejected_lines(read_table(spark, config.path("log"))).first().reason
        == "missing_date"
    )
    lenient_df = ingest_export(spark, replace(config, strict=False))
    assert get_rejected_lines(lenient_df).first().reason == "bad_date"


def test_loads_log_from_typed_table(spark, tmp_path):
    lines_df = make_lines(
        spark, [(7, "2024-01-25", 9, 1.5), (None, "2024-01-25", 9, 1)]
    )
    lines_df.toDF("card", "day", "receipt", "net").write.parquet(
        str(tmp_path / "lines")
    )
    config = JobConfig(
        str(tmp_path / "lines"), str(tmp_path), "table", ExportLayout(CUSTOM_ROLES)
    )
    assert load_log(spark, config).collect() == [EXPECTED_ROW]


def test_loads_log_from_csv_with_inferred_schema(spark, tmp_path):
    text = 'note,net,day,card,receipt\n"tea, ""green""",1.5,25.01.2024,7,9'
    config = prepare_export_job(
        tmp_path, text, input_format="inferred_csv", layout=ExportLayout(CUSTOM_ROLES)
    )
    assert load_log(spark, config).collect() == [EXPECTED_ROW]
    assert read_table(spark, config.path("log")).first().note == 'tea, "green"'
    with pytest.raises(ValueError, match="lacks"):
        load_log(spark, replace(config, layout=ExportLayout()))


def test_infers_first_type_that_parses_all_column_values(spark):
    columns = {
        "integer": ["007", "-3", "NA"],
        "amount": ["1", "2.5", "-0.25"],
        "decimal": ["1", "2.5", "0.125"],
        "double": ["1e3", ".5", "2"],
        "year-month-day": ["2024-01-02", "2024/1/3 7:05", "2024-01-04T10:00:00.5"],
        "month-day-year": ["01/02/2024", "01/03/2024", ""],
        "day-month-year": ["01/02/2024", "13/02/2024", "1.3.2024 10:00"],
        "boolean": ["true", "FALSE", "NULL"],
        "text": ["1", "2", "three"],
    }
    roles = ColumnRoles(
        customer="text", date="year-month-day", basket="integer", amount="amount"
    )
    lines_df = make_export_lines(
        spark, ",".join(columns), *map(",".join, zip(*columns.values()))
    )
    names, raw_df = inferred.parse_text_columns(lines_df, roles)
    types = inferred.infer_types(names, raw_df, roles)
    assert [column_type.name for column_type in types.values()] == list(columns)

    rows = inferred.read_typed(raw_df, types, roles).orderBy("line_no").collect()
    assert [row.reason for row in rows] == [None, None, "missing_basket"]
    timestamps = datetime(2024, 1, 3, 7, 5), datetime(2024, 1, 3), datetime(2024, 2, 13)
    assert rows[1][2:-3] == (
        -3,
        Decimal("2.5"),
        Decimal("2.5"),
        0.5,
        *timestamps,
        False,
        "2",
    )


@pytest.mark.parametrize("text_ids", [8, 12])
def test_schema_inference_preserves_rare_valid_values(spark, tmp_path, text_ids):
    customer_ids = [f"K{i}" if i < text_ids else f"{i:03d}" for i in range(100)]
    lines = [
        f"{customer_id},2024-01-25,9,{'0.125' if customer_id == 'K0' else 1}"
        for customer_id in customer_ids
    ]
    invalid_lines = ["1,2023-02-29,9,1", "1,2024-01-25,9,€1"]
    text = "\n".join(
        ["card,day,receipt,net", *lines, "", "card,day,receipt,net", *invalid_lines]
    )
    config = prepare_export_job(
        tmp_path, text, input_format="inferred_csv", layout=ExportLayout(CUSTOM_ROLES)
    )
    amounts = dict(
        load_log(spark, config).select("customer_no", "item_net_amount").collect()
    )
    assert amounts == dict.fromkeys(customer_ids, 1) | {"K0": Decimal("0.125")}
    assert sorted(
        get_rejected_lines(read_table(spark, config.path("log"))).collect()
    ) == [
        ("till.csv", 104, invalid_lines[0], "bad_date"),
        ("till.csv", 105, invalid_lines[1], "bad_amount"),
    ]


def test_schema_inference_requires_header_with_unique_names(spark):
    with pytest.raises(ValueError, match="header"):
        inferred.read_inferred(make_export_lines(spark))
    with pytest.raises(ValueError, match="must differ"):
        inferred.read_inferred(make_export_lines(spark, f"{HEADER},ITEM_TEXT"))


def test_schema_inference_parses_all_lines_accepted_by_declared_layout(spark, data_dir):
    declared_df = jobs.csv_ingest(spark, data_dir)
    inferred_df = jobs.csv_inferred_ingest(spark, data_dir).where("status = 'accepted'")
    assert inferred_df.columns[2:-3] == HEADER.split(",")
    matched_df = inferred_df.join(declared_df, ["file_name", "line_no"], "left_semi")
    cast_columns = (
        matched_df[name].try_cast(dtype).alias(name)
        for name, dtype in declared_df.dtypes
    )
    assert_same_table(matched_df.select(*cast_columns), declared_df)
