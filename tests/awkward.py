"""Generate small synthetic input tables with a high proportion of edge cases.

The data covers day, cutoff and time limit boundaries, updates to any column, load times earlier than
event times, and nulls in every nullable column. Export lines are deliberately malformed.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from random import Random

from tests.rows import (
    Row,
    dispute,
    export_file,
    settlement_leg,
    merchant,
    processor,
    rate,
    transaction,
)
from tillbook.ingest.parsing import EXPORT_FEEDS
from tillbook.sources import schemas

ONE_MICROSECOND = timedelta(microseconds=1)
ONE_DAY = timedelta(days=1)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
MERCHANT_IDS = [*(f"m{i}" for i in range(20)), "", "M1", "m～", "m\U0001d4cf"]
PROCESSOR_IDS = ["p1"] * 8 + ["p2"] * 4 + ["p3", "p3", "P1", "gone", None]
CURRENCIES = ["USD"] * 4 + ["EUR"] * 3 + ["GBP", "GBP", "JPY", "NZD", "eur", None]
BOUNDARY_DATES = [
    datetime(2025, 12, 31),
    *(
        datetime(2026, month, day)
        for month, day in [(1, 1), (3, 8), (4, 1), (10, 1), (12, 1), (12, 25), (12, 31)]
    ),
    datetime(2027, 1, 1),
]
EDGE_CASE_NAMES = ['Comma, "Quote"\nand line', " pad ", "a\r\n\0\rb", "x@y", "", None]
EDGE_CASE_EMAILS = [
    " SHARED1@mail.example ",
    "nobody@unset.example",
    "q@z.test",
    "@",
    "a@b@c",
    "\U0001d4cf-x",
    "",
    None,
]

VALID_FIELDS = {
    "string": [
        "a1",
        "b 2",
        " pad ",
        '"x,y"',
        '"say ""hi"""',
        "ü\U0001d4cf",
        "back\\slash",
        "null",
    ],
    "bigint": ["0", "-0", "1250", "-999999999999", '"77"', "007"],
    "decimal(18,6)": ["1", "0.000001", "999999999999.999999", '"1.08"'],
    "timestamp_ntz": [
        "2026-12-31 23:59:59",
        "2024-02-29 00:00:00",
        "2026-03-08 02:30:00",
        "1582-10-10 00:00:00",
    ],
}
INVALID_FIELDS = [
    *(
        "",
        "",
        '""',
        " 1",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1234567890123",
        "1.1234567",
        "١٢",
        "12 ",
        "-1.5",
    ),
    *(
        '"open',
        'in"side',
        '"a"b',
        ' "a"',
        "a,b",
        "2026-02-30 00:00:00",
        "2026-01-01 24:00:00",
        "2026-01-01",
    ),
    *(
        "2026-01-01T00:00:00",
        "2026-1-1 0:0:0",
        "2026-01-01 23:59:60",
        "2026-01-01 00:00:00.5",
        "0000-01-01 00:00:00",
    ),
]


def generate_edge_case_tables(seed: int) -> dict[schemas.Source, list[Row]]:
    rng = Random(seed)
    transactions = _generate_transactions(rng)
    extracts = _generate_merchant_extracts(rng)
    latest_merchants = {
        row["merchant_id"]: row
        for row in extracts
        if row["merchant_id"] not in ("m3", "m4")
    }
    return {
        schemas.TRANSACTIONS: transactions,
        schemas.SETTLEMENTS: _generate_settlements(rng, transactions),
        schemas.DISPUTES: _generate_disputes(rng, transactions),
        schemas.FX_RATES: _generate_fx_rates(rng),
        schemas.PROCESSORS: [
            processor("p1"),
            processor("p2", settlement_currency="EUR", payout_delay_days=0),
            processor(
                "p3",
                processor_name=None,
                settlement_currency=None,
                payout_delay_days=None,
            ),
            processor("unused"),
        ],
        schemas.MERCHANTS: [
            *latest_merchants.values(),
            merchant("idle", category="Nothing sold"),
        ],
        schemas.MERCHANT_EXTRACTS: extracts,
        schemas.LANDING_LINES: _generate_landing_lines(rng),
    }


def _random_timestamp(rng: Random) -> datetime:
    if rng.random() < 0.3:
        return rng.choice(BOUNDARY_DATES) + rng.choice(
            [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND]
        )
    return datetime(2025, 12, 1) + timedelta(seconds=rng.randrange(440 * 86_400))


def _generate_record_versions(
    rng: Random, source: schemas.Source, make_row: Callable[[], Row]
) -> list[Row]:
    """Generate the rows for one key: an initial version, later updates to some columns, and exact duplicates."""
    row = make_row()
    event_time = row[source.event_time]
    next_morning = (
        event_time.replace(hour=5, minute=0, second=0, microsecond=0) + ONE_DAY
    )
    delay = rng.choice(
        [
            0 * ONE_DAY,
            7 * ONE_DAY,
            7 * ONE_DAY + ONE_MICROSECOND,
            60 * ONE_DAY,
            -20 * ONE_DAY,
        ]
    )
    versions = [
        row
        | {"loaded_at": rng.choice([next_morning, next_morning, event_time + delay])}
    ]
    while rng.random() < 0.35:
        changes = {
            name: value for name, value in make_row().items() if rng.random() < 0.3
        }
        last_load = versions[-1]["loaded_at"]
        next_load = rng.choice(
            [
                last_load + ONE_MICROSECOND,
                last_load + 9 * ONE_DAY,
                *(day for day in BOUNDARY_DATES if day > last_load),
            ]
        )
        versions.append(versions[-1] | changes | {"loaded_at": next_load})
    return [
        version for version in versions for _ in range(rng.choice([1, 1, 1, 1, 2, 3]))
    ]


def _generate_feed(
    rng: Random, source: schemas.Source, n_records: int, make_row: Callable[[int], Row]
) -> list[Row]:
    rows = [
        row
        for index in range(n_records)
        for row in _generate_record_versions(rng, source, lambda: make_row(index))
    ]
    return rng.sample(rows, len(rows))


def _generate_transactions(rng: Random) -> list[Row]:
    def make_transaction(index: int) -> Row:
        gross = rng.choice(
            [rng.randrange(100, 90_000)] * 12
            + [-rng.randrange(9_000), 0, 999_999_999_999]
        )
        return transaction(
            f"t{index}" if index else "",
            merchant_id=rng.choice(
                [*MERCHANT_IDS, *["m0"] * 12, "stranger", None, None]
            ),
            processor_id=rng.choice(PROCESSOR_IDS),
            transaction_type=rng.choice(
                ["charge"] * 12 + ["refund"] * 3 + ["CHARGE", None]
            ),
            gross_amount_cents=gross,
            currency=rng.choice(CURRENCIES),
            fee_amount_cents=rng.choice([gross * 3 // 100] * 6 + [0, 9_000, None]),
            status=rng.choice(
                ["captured"] * 8
                + ["failed", "failed", "refunded", "disputed", "failed ", None]
            ),
            created_at=_random_timestamp(rng),
        )

    attempt_times = []
    for _ in range(12):
        attempted_at = _random_timestamp(rng)
        for _ in range(20):
            attempted_at += (
                rng.choice(
                    [
                        0,
                        1,
                        60_000_000,
                        60_000_000,
                        120_000_000,
                        299_999_999,
                        300_000_000,
                    ]
                )
                * ONE_MICROSECOND
            )
            attempt_times.append(attempted_at)

    def make_failed_attempt(index: int) -> Row:
        return transaction(
            f"a{index}",
            processor_id=rng.choice(PROCESSOR_IDS),
            status="failed",
            created_at=attempt_times[index],
        )

    source = schemas.TRANSACTIONS
    return _generate_feed(rng, source, 700, make_transaction) + _generate_feed(
        rng, source, len(attempt_times), make_failed_attempt
    )


def _generate_settlements(rng: Random, transactions: list[Row]) -> list[Row]:
    def make_settlement(index: int) -> Row:
        txn = transactions[0] if rng.random() < 0.05 else rng.choice(transactions)
        net = txn["gross_amount_cents"] - (txn["fee_amount_cents"] or 0)
        return settlement_leg(
            f"s{index}",
            rng.choice([txn["transaction_id"]] * 20 + ["unknown", None]),
            settled_amount_cents=rng.choice([net, net, net, net // 2, -net, 0]),
            settlement_currency=rng.choice([txn["currency"], rng.choice(CURRENCIES)]),
            fx_rate_applied=rng.choice(["1", "1.071234", "0.86", "0", None]),
            settled_at=txn["created_at"]
            + rng.choice([0, 1, 2, 2, 3, 14, 40]) * ONE_DAY
            + rng.randint(-1, 1) * ONE_MICROSECOND,
            payout_id=rng.choice([f"payout-{rng.randrange(30)}"] * 9 + [None]),
        )

    return _generate_feed(rng, schemas.SETTLEMENTS, 1_000, make_settlement)


def _generate_disputes(rng: Random, transactions: list[Row]) -> list[Row]:
    def make_dispute(index: int) -> Row:
        txn = transactions[0] if rng.random() < 0.05 else rng.choice(transactions)
        gross = abs(txn["gross_amount_cents"])
        opened_at = txn["created_at"] + rng.choice([-35, 0, 5, 5, 5, 45, 100]) * ONE_DAY
        return dispute(
            f"d{index}",
            rng.choice([txn["transaction_id"]] * 20 + ["unknown", None]),
            reason=rng.choice(
                [
                    "fraud",
                    " FRAUD ",
                    "late",
                    "other: a: b",
                    "Other :c",
                    "Échec",
                    "\tx",
                    "",
                    None,
                ]
            ),
            status=rng.choice(
                ["open"] * 2 + ["won"] * 2 + ["lost"] * 5 + ["Lost", None]
            ),
            amount_cents=rng.choice(
                [gross, gross // 2, gross % 10**9 + 1, gross % 10**9 + 2, None]
            ),
            opened_at=opened_at,
            resolved_at=rng.choice(
                [None, *(opened_at + days * ONE_DAY for days in (-2, 0, 0.6, 16, 70))]
            ),
        )

    return _generate_feed(rng, schemas.DISPUTES, 450, make_dispute)


def _generate_fx_rates(rng: Random) -> list[Row]:
    rows = []
    for currency, base_rate in {"EUR": 1.08, "GBP": 1.27, "JPY": 0.0067}.items():
        for day in (
            datetime(2026, 1, 3) + offset * ONE_DAY
            for offset in range(360)
            if rng.random() < 0.85
        ):
            for loaded_at in {
                day + ONE_DAY,
                rng.choice([day + ONE_DAY] * 15 + BOUNDARY_DATES),
            }:
                quote = rng.choice(
                    [f"{base_rate * rng.uniform(0.95, 1.05):.6f}"] * 20
                    + ["0", "-1", None]
                )
                rows += [rate(currency, day.date(), quote, loaded_at)] * rng.choice(
                    [1, 1, 2]
                )
    return [*rows, rate("USD", "2026-04-01", "1.01", datetime(2026, 12, 31, 4))]


def _generate_merchant_extracts(rng: Random) -> list[Row]:
    emails = [f"shared{i}@mail.example" for i in range(40)] + EDGE_CASE_EMAILS
    rows = []
    for merchant_id in MERCHANT_IDS:
        row = merchant(
            merchant_id,
            signup_date=rng.choice(
                [_random_timestamp(rng).date(), date(2024, 2, 29), None]
            ),
        )
        for extracted_at in (datetime(2026, month, 1) for month in range(1, 13)):
            if rng.random() < 0.5:
                row = row | {
                    "merchant_name": rng.choice(EDGE_CASE_NAMES),
                    "merchant_email": rng.choice(
                        [rng.choice(emails), *[row["merchant_email"]] * 2]
                    ),
                    "category": rng.choice(["Books", "Books", "Games", None]),
                    "country": rng.choice(["US", "CA", "DE", None]),
                    "status": rng.choice(
                        ["active"] * 4
                        + ["suspended", "suspended", "churned", "Active", None]
                    ),
                }
            if rng.random() < 0.5:
                row = row | {
                    "source_last_modified": extracted_at
                    + rng.choice([-90, -10, -10, 0, 45]) * ONE_DAY
                }
            rows += [row | {"extracted_at": extracted_at}] * rng.choice(
                [0, 1, 1, 1, 1, 2]
            )
    return rows


def _generate_landing_lines(rng: Random) -> list[Row]:
    def random_field(dtype: str) -> str:
        return rng.choice(
            INVALID_FIELDS if rng.random() < 0.12 else VALID_FIELDS[dtype]
        )

    rows = []
    for index, feed in enumerate([*EXPORT_FEEDS] * 8):
        source = EXPORT_FEEDS[feed]
        columns = source.business_columns + rng.choice(
            [[], [], ["amount_cents"], [source.event_time], [""]]
        )
        columns = rng.sample(columns, len(columns) - rng.choice([0, 0, 0, 1]))
        header = ",".join(rng.choice([name, f'"{name}"']) for name in columns)
        lines = [
            ",".join(
                random_field(source.columns.get(name, "string")) for name in columns
            )
            for _ in range(60)
        ]
        rows += export_file(
            f"{feed}/{index}.csv",
            feed,
            [header, *lines, "", header, lines[0]],
            _random_timestamp(rng),
        )
    valid_header = "dispute_id,opened_at,reason"
    valid_line = "d1,2026-01-01 00:00:00,"
    return [
        *rows,
        *export_file(
            "long.csv",
            "disputes",
            [valid_header, valid_line + '"' + 'a,""' * 50_000 + '"'],
        ),
        *export_file("header-only.csv", "disputes", [valid_header]),
        *export_file("headless.csv", "disputes", [valid_header, valid_line])[1:],
        *export_file("bad-header.csv", "disputes", [valid_header + '"', valid_line]),
        *export_file("other-feed.csv", "Disputes", [valid_header, valid_line]),
    ]
