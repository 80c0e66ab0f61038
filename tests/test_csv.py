"""Tests for CSV loading. The malformed lines below are synthetic."""

import csv
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import NumberFormatException

from tests.support import to_records
from txrisk.plans.overview import dataset_summary
from txrisk.sources.schemas import LABELLED_TRANSACTION_SCHEMA, MONEY_COLUMNS
from txrisk.sources.tables import read_table

HEADER = ",".join(LABELLED_TRANSACTION_SCHEMA.names)
LONG_ACCOUNT = 'é, "x" ' * 20_000


def make_csv_line(tx_id: str, **overrides: str) -> str:
    defaults = dict(
        zip(
            LABELLED_TRANSACTION_SCHEMA.names,
            f"{tx_id},1,op_03,5,A,9,4,B,0,5,0".rsplit(",", 10),
            strict=True,
        )
    )
    return ",".join((defaults | overrides).values())


LINE_CASES = [
    ("\ufeff" + HEADER, "skipped"),
    (make_csv_line("plain"), "kept"),
    (make_csv_line("return") + "\r", "kept"),
    ("", "skipped"),
    ("\r", "skipped"),
    (" ", "malformed"),
    (HEADER, "period"),
    (",".join(f'"{field}"' for field in make_csv_line("quoted").split(",")), "kept"),
    (
        make_csv_line(
            "gaps",
            operation="NA",
            amount='"NaN"',
            origin_account='""',
            destination_account="null",
        ),
        "kept",
    ),
    (
        make_csv_line(
            "text",
            operation=" na ",
            origin_account='"a,""b"""',
            destination_account='""""',
        ),
        "kept",
    ),
    (
        make_csv_line(
            "long", origin_account='"' + LONG_ACCOUNT.replace('"', '""') + '"'
        ),
        "kept",
    ),
    (
        make_csv_line(
            "numbers",
            period="-2147483648",
            amount="+1.25e+04",
            origin_balance_before=".5",
        ),
        "kept",
    ),
    (make_csv_line("open", origin_account='"A'), "malformed"),
    (make_csv_line("open at the end", fraud_flag='"0'), "malformed"),
    (make_csv_line("short")[:-2], "malformed"),
    (make_csv_line("wide") + ",", "malformed"),
    (make_csv_line("NA", period="x"), "id"),
    *[
        (make_csv_line("p", period=period, amount="x"), "period")
        for period in ("", "12.5", "2147483648", " 1", "1e2", "١")
    ],
    *[
        (make_csv_line("n", amount=amount), "number")
        for amount in ("inf", "1e999", "nan", "1d", "0x1p3", "-", '"1 250,50"')
    ],
    (make_csv_line("n", destination_balance_after="1.2.3", fraud_flag="2"), "number"),
    *[
        (make_csv_line("l", fraud_flag=label), "label")
        for label in ("", "2", "-1", "yes", "0\r\r")
    ],
    (make_csv_line("plain", amount="6"), "repeat"),
    (make_csv_line("l"), "kept"),
]


def reference_parse_lines(lines):
    """Parse lines with Python's CSV reader, mapping each to its typed row if valid or else its rejection reason."""
    outcomes, seen_ids = {}, set()
    for line in sorted(
        lines, key=lambda line: (line["file_name"].encode(), line["line_no"])
    ):
        text = line["line_text"].removesuffix("\r")
        if line["line_no"] == 1 or not text:
            continue
        outcome = _parse_line(text, line["labelled"])
        if isinstance(outcome, dict):
            row_id = outcome["id"]
            outcome = (
                "repeat"
                if row_id in seen_ids
                else outcome | {key: line[key] for key in line if key != "line_text"}
            )
            seen_ids.add(row_id)
        outcomes[line["file_name"], line["line_no"]] = outcome
    return outcomes


def _parse_line(text, is_labelled):
    try:
        (fields,) = csv.reader([text], strict=True)
    except csv.Error:
        return "malformed"
    if len(fields) != 10 + is_labelled:
        return "malformed"
    values = [
        None if field in ("", "NA", "NaN", "null") else field for field in [*fields, ""]
    ]
    row = dict(zip(LABELLED_TRANSACTION_SCHEMA.names, values, strict=False))
    if row["id"] is None:
        return "id"
    if not re.fullmatch(r"-?\d+", row["period"] or "") or int(
        row["period"]
    ) not in range(-(2**31), 2**31):
        return "period"
    try:
        money_values = {
            name: float(row[name]) for name in MONEY_COLUMNS if row[name] is not None
        }
    except ValueError:
        return "number"
    if not all(map(math.isfinite, money_values.values())):
        return "number"
    if is_labelled and row["fraud_flag"] not in ("0", "1"):
        return "label"
    return (
        row
        | money_values
        | {
            "period": int(row["period"]),
            "fraud_flag": int(row["fraud_flag"]) if is_labelled else None,
        }
    )


def test_trusted_csv_is_read_by_column_name(spark, tmp_path):
    (tmp_path / "score_template.csv").write_text(
        '\ufefftarget,extra,id\r\n0.5,x," a,""b"" "\r\nNA,y,007\r\n', "utf-8"
    )
    actual = to_records(read_table(spark, str(tmp_path), "score_template"))
    assert actual == [{"id": ' a,"b" ', "target": 0.5}, {"id": "007", "target": None}]


def test_trusted_csv_raises_on_invalid_or_missing_input(spark, tmp_path):
    (tmp_path / "score_template.csv").write_text("id,target\na,high\n")
    with pytest.raises(NumberFormatException):
        read_table(spark, str(tmp_path), "score_template").collect()
    (tmp_path / "score_files.csv").write_text("id,target\na,1\n")
    with pytest.raises(ValueError, match="file_name"):
        read_table(spark, str(tmp_path), "score_files")
    with pytest.raises(FileNotFoundError, match="tx_history"):
        read_table(spark, str(tmp_path), "tx_history")
