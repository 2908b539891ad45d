"""Accounting rules shared by the ledger, marts, metrics and streaming jobs.

The expressions reference the transaction columns produced by `tillbook.models`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillbook.functions.money import AMOUNT_TYPE, USD

GROSS_REVENUE = "gross_revenue"
REVENUE_REVERSAL = "revenue_reversal"
BAD_DEBT_WRITEOFF = "bad_debt_writeoff"
PENDING_DISPUTE_HOLD = "pending_dispute_hold"
UNRECOGNIZED = "unrecognized"
REVENUE_CATEGORIES = (
    GROSS_REVENUE,
    REVENUE_REVERSAL,
    BAD_DEBT_WRITEOFF,
    PENDING_DISPUTE_HOLD,
    UNRECOGNIZED,
)


def is_charge() -> Column:
    """Match all charge attempts, including failed ones."""
    return expr("transaction_type = 'charge'")


def is_refund() -> Column:
    """Match all refunds, regardless of status."""
    return expr("transaction_type = 'refund'")


def is_non_failed_transaction() -> Column:
    """Match transactions that did not fail. A null status does not match."""
    return expr("transaction_status <> 'failed'")


def is_sale() -> Column:
    """Match non-failed charges, which count towards gross merchandise value (GMV)."""
    return is_charge() & is_non_failed_transaction()


def is_captured_charge() -> Column:
    """Match captured charges that have not since been disputed or refunded."""
    return expr("transaction_type = 'charge' AND transaction_status = 'captured'")


def revenue_category() -> Column:
    """Classify a transaction into a revenue category.

    Dispute status takes precedence over transaction type: a lost dispute on a settled transaction is bad
    debt rather than a refund, and an open dispute puts the funds on hold. A charge is recognised as
    revenue only once it has settled.
    """
    return expr(f"""
        CASE
            WHEN is_settled AND dispute_status = 'lost' THEN '{BAD_DEBT_WRITEOFF}'
            WHEN dispute_status = 'open' THEN '{PENDING_DISPUTE_HOLD}'
            WHEN transaction_type = 'refund' THEN '{REVENUE_REVERSAL}'
            WHEN is_settled AND transaction_type = 'charge' THEN '{GROSS_REVENUE}'
            ELSE '{UNRECOGNIZED}'
        END""")


def fx_gain_loss(
    booked_col: str = "net_amount_usd", settled_col: str = "settled_amount_usd"
) -> Column:
    """Return the realised FX gain or loss: settled minus booked USD, rounded to cents. Zero if unsettled."""
    return expr(
        f"cast(if(is_settled, round({settled_col} - {booked_col}, 2), 0) AS {AMOUNT_TYPE})"
    )


def bad_debt_writeoff() -> Column:
    """Return the absolute net USD amount for written-off transactions, and zero otherwise."""
    return expr(
        f"cast(if(revenue_category = '{BAD_DEBT_WRITEOFF}', abs(net_amount_usd), 0) AS {USD})"
    )
