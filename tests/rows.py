"""Helpers for building small test input tables. All names, addresses and payments are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillbook.sources.schemas import ALL_SOURCES, Source

Row = dict[str, Any]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_STRING_PARSERS = {
    "decimal(18,6)": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def transaction(transaction_id: str, **changes: Any) -> Row:
    """Build a transaction row, by default a captured 100 USD charge with a 3 USD fee."""
    return {
        "transaction_id": transaction_id,
        "merchant_id": "m1",
        "processor_id": "p1",
        "transaction_type": "charge",
        "gross_amount_cents": 10_000,
        "currency": "USD",
        "fee_amount_cents": 300,
        "status": "captured",
        "created_at": "2026-03-02 12:00",
        "loaded_at": "2026-03-03 04:00",
    } | changes


def settlement_leg(
    settlement_id: str, transaction_id: str | None, **changes: Any
) -> Row:
    """Build a settlement leg row that settles the default charge in full."""
    return {
        "settlement_id": settlement_id,
        "transaction_id": transaction_id,
        "settled_amount_cents": 9_700,
        "settlement_currency": "USD",
        "fx_rate_applied": "1",
        "settled_at": "2026-03-04 09:00",
        "payout_id": "payout-1",
        "loaded_at": "2026-03-05 04:00",
    } | changes


def dispute(dispute_id: str, transaction_id: str | None, **changes: Any) -> Row:
    """Build an open dispute row for the full amount of the default charge."""
    return {
        "dispute_id": dispute_id,
        "transaction_id": transaction_id,
        "reason": "not_received",
        "status": "open",
        "amount_cents": 10_000,
        "opened_at": "2026-03-10 10:00",
        "resolved_at": None,
        "loaded_at": "2026-03-11 04:00",
    } | changes


def rate(
    currency: str,
    rate_date: date | str,
    usd_rate: str | None,
    loaded_at: datetime | str = "2026-03-01",
) -> Row:
    return {
        "currency": currency,
        "rate_date": rate_date,
        "usd_rate": usd_rate,
        "loaded_at": loaded_at,
    }


def processor(processor_id: str, **changes: Any) -> Row:
    return {
        "processor_id": processor_id,
        "processor_name": f"Processor {processor_id}",
        "settlement_currency": "USD",
        "payout_delay_days": 2,
    } | changes


def merchant(merchant_id: str, **changes: Any) -> Row:
    """Build a merchant list row, or a merchant extract row if `extracted_at` is given."""
    return {
        "merchant_id": merchant_id,
        "merchant_name": f"Shop {merchant_id}",
        "merchant_email": f"owner@{merchant_id}.example",
        "category": "Books",
        "country": "US",
        "signup_date": "2026-01-15",
        "status": "active",
        "source_last_modified": "2026-01-15 08:00",
    } | changes


def export_file(
    file_name: str,
    feed: str,
    lines: Sequence[str],
    received_at: datetime | str = "2027-01-01",
) -> list[Row]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "feed": feed,
            "line_text": text,
            "received_at": received_at,
        }
        for line_no, text in enumerate(lines, start=1)
    ]


def to_arrow_table(source: Source, rows: Sequence[Row]) -> pa.Table:
    """Convert rows to an Arrow table with the source's schema. Rates, dates and timestamps may be strings."""

    def parse_value(value: Any, dtype: str) -> Any:
        return (
            _STRING_PARSERS[dtype](value)
            if isinstance(value, str) and dtype in _STRING_PARSERS
            else value
        )

    columns = {
        name: pa.array(
            [parse_value(row[name], dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for name, dtype in source.columns.items()
    }
    return pa.table(columns)


def append_source_files(
    folder: Path, file_stem: str, tables: Mapping[Source, Sequence[Row]]
) -> str:
    """Add `<file_stem>.parquet` to each given table's directory. Other input tables are created empty if missing."""
    for source in ALL_SOURCES:
        table_dir = folder / source.file_name
        if source in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow_table(source, tables.get(source, [])), table_dir / "_landing"
            )
            (table_dir / "_landing").rename(table_dir / f"{file_stem}.parquet")
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls last."""
    rows = df.selectExpr(*columns or "*").collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def write_tables(folder: Path, tables: Mapping[Source, Sequence[Row]]) -> str:
    """Write every input table to `folder`. Tables not in `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in ALL_SOURCES:
        pq.write_table(
            to_arrow_table(source, tables.get(source, [])), folder / source.file_name
        )
    return str(folder)
