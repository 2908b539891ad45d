"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


@dataclass(frozen=True, eq=False)
class Source:
    """The definition of an input table.

    `required` lists the non-nullable columns. A source with an `event_time` is a feed: it is
    append-only, a later load may redeliver a key, and `loaded_at` distinguishes the versions.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]
    event_time: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def is_feed(self) -> bool:
        return self.event_time is not None

    @property
    def business_columns(self) -> list[str]:
        """The columns populated by the upstream system: all except `loaded_at`."""
        return [name for name in self.columns if name != "loaded_at"]


TRANSACTIONS = Source(
    "raw_transactions",
    {
        "transaction_id": "string",
        "merchant_id": "string",
        "processor_id": "string",
        "transaction_type": "string",
        "gross_amount_cents": "bigint",
        "currency": "string",
        "fee_amount_cents": "bigint",
        "status": "string",
        "created_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    key=("transaction_id",),
    required=("transaction_id", "gross_amount_cents", "created_at", "loaded_at"),
    event_time="created_at",
)

SETTLEMENTS = Source(
    "raw_settlements",
    {
        "settlement_id": "string",
        "transaction_id": "string",
        "settled_amount_cents": "bigint",
        "settlement_currency": "string",
        "fx_rate_applied": "decimal(18,6)",
        "settled_at": "timestamp_ntz",
        "payout_id": "string",
        "loaded_at": "timestamp_ntz",
    },
    key=("settlement_id",),
    required=("settlement_id", "settled_amount_cents", "settled_at", "loaded_at"),
    event_time="settled_at",
)

DISPUTES = Source(
    "raw_disputes",
    {
        "dispute_id": "string",
        "transaction_id": "string",
        "reason": "string",
        "status": "string",
        "amount_cents": "bigint",
        "opened_at": "timestamp_ntz",
        "resolved_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    key=("dispute_id",),
    required=("dispute_id", "opened_at", "loaded_at"),
    event_time="opened_at",
)

FX_RATES = Source(
    "raw_fx_rates",
    {
        "currency": "string",
        "rate_date": "date",
        "usd_rate": "decimal(18,6)",
        "loaded_at": "timestamp_ntz",
    },
    key=("currency", "rate_date"),
    required=("currency", "rate_date", "loaded_at"),
    event_time="rate_date",
)

PROCESSORS = Source(
    "raw_processors",
    {
        "processor_id": "string",
        "processor_name": "string",
        "settlement_currency": "string",
        "payout_delay_days": "int",
    },
    key=("processor_id",),
    required=("processor_id",),
)

MERCHANTS = Source(
    "raw_merchants",
    {
        "merchant_id": "string",
        "merchant_name": "string",
        "merchant_email": "string",
        "category": "string",
        "country": "string",
        "signup_date": "date",
        "status": "string",
        "source_last_modified": "timestamp_ntz",
    },
    key=("merchant_id",),
    required=("merchant_id", "source_last_modified"),
)

MERCHANT_EXTRACTS = Source(
    "merchant_extracts",
    {**MERCHANTS.columns, "extracted_at": "timestamp_ntz"},
    key=("merchant_id", "extracted_at"),
    required=(*MERCHANTS.required, "extracted_at"),
)

LANDING_LINES = Source(
    "landing_lines",
    {
        "file_name": "string",
        "line_no": "int",
        "feed": "string",
        "line_text": "string",
        "received_at": "timestamp_ntz",
    },
    key=("file_name", "line_no"),
    required=("file_name", "line_no", "feed", "line_text", "received_at"),
)

FEEDS = (TRANSACTIONS, SETTLEMENTS, DISPUTES, FX_RATES)
RAW_SOURCES = (*FEEDS, PROCESSORS, MERCHANTS)
ALL_SOURCES = (*RAW_SOURCES, MERCHANT_EXTRACTS, LANDING_LINES)
