"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from txrisk.sources.schemas import INPUT_SCHEMAS

Record = dict[str, Any]


def make_transaction(
    id: str, period: int, origin: str | None, destination: str | None, **overrides: Any
) -> Record:
    """Build a non-fraudulent risk transfer of amount 10 with consistent balances, then apply `overrides`."""
    return {
        "id": id,
        "period": period,
        "operation": "op_03",
        "amount": 10.0,
        "origin_account": origin,
        "origin_balance_before": 100.0,
        "origin_balance_after": 90.0,
        "destination_account": destination,
        "destination_balance_before": 0.0,
        "destination_balance_after": 10.0,
        "fraud_flag": 0,
        **overrides,
    }


def make_delivery(delivery_id: int, transaction: Record, **overrides: Any) -> Record:
    received_at = datetime(2030, 1, 1, tzinfo=UTC) + timedelta(
        minutes=delivery_id * 37 % 1009
    )
    return {
        **transaction,
        "delivery_id": delivery_id,
        "received_at": received_at,
        **overrides,
    }


def write_table(path: Path, table_name: str, rows: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


class IncrementalFeed:
    """An input directory that receives feed files one at a time, with a sibling output directory."""

    def __init__(self, root: Path, history: Iterable[Record]) -> None:
        self.data_dir = write_tables(root / "in", tx_history=history)
        self.out_dir = str(root / "out")
        self._folder = root / "in" / "tx_feed.parquet"
        self._files = 0

    def deliver(self, rows: Iterable[Record]) -> Path:
        self._files += 1
        staging_path = self._folder / "_arriving"
        write_table(staging_path, "tx_feed", rows)
        return staging_path.rename(self._folder / f"part-{self._files}.parquet")


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`.

    The tables are loaded into memory first. When scanning Parquet directly, DuckDB may rely on column statistics,
    which exclude NaN, and optimize away `isnan`.
    """
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.from_arrow(pq.read_table(path)).create(name)
        return pa.table(connection.sql(sql))


def to_records(table: DataFrame | pa.Table) -> list[Record]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, *key_columns: str) -> dict[Any, Record]:
    """Return the rows indexed by `key_columns`, asserting that the key is unique."""
    records = to_records(table)
    by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in records
    }
    assert len(by_key) == len(records), f"{key_columns} is not unique"
    return by_key


def assert_same_rows(
    actual: DataFrame,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
    extra_tolerance: Callable[[Record, str], float] = lambda row, column: 0.0,
) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats may differ by `tolerance`, relative or absolute. `extra_tolerance` returns an additional absolute tolerance
    for a given expected row and column. Array elements are compared as separate columns named like `profiles[3]`.
    """
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_records(actual_table),
        _to_sorted_records(expected_table),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if value != expected_row[name]
            and not _is_close(
                value,
                expected_row[name],
                tolerance,
                extra_tolerance(expected_row, name),
            )
        }
        assert (
            not mismatches
        ), f"the row starting with {list(actual_row.values())[:2]} differs: {mismatches}"


def average_precision(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute average precision by brute force, using each fraud's score as an inclusive threshold."""
    rows = list(zip(labels, scores, strict=True))
    flagged_per_threshold = (
        [label for label, score in rows if score >= threshold]
        for is_fraud, threshold in rows
        if is_fraud
    )
    precisions = [sum(flagged) / len(flagged) for flagged in flagged_per_threshold]
    return sum(precisions) / len(precisions) if precisions else 0.0


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type).removeprefix("large_")
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_sorted_records(table: pa.Table) -> list[Record]:
    """Return flattened records sorted by non-float columns first, so rounding cannot change which rows are compared."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return [
        _flatten_record(row)
        for row in table.sort_by(
            [(field.name, "ascending") for field in sort_fields]
        ).to_pylist()
    ]


def _flatten_record(row: Record) -> Record:
    flattened = {}
    for name, value in row.items():
        flattened |= (
            {f"{name}[{i}]": item for i, item in enumerate(value)}
            if isinstance(value, list)
            else {name: value}
        )
    return flattened


def _is_close(
    actual: Any, expected: Any, tolerance: float, extra_tolerance: float
) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return False
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance + extra_tolerance
    )
