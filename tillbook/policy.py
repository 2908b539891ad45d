"""Finance settings shared by several jobs. Every job that uses one also takes it as a parameter."""

from dataclasses import dataclass
from datetime import date

# Placeholder customer acquisition cost (CAC) per merchant, until marketing spend is available as a feed.
ASSUMED_CAC_USD = 150

# Reporting calendar bounds. The end date is exclusive.
CALENDAR_START = date(2026, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# PII columns in the merchant list, and the roles that may read them unmasked.
PII_COLUMNS = ("merchant_name", "merchant_email")
PRIVILEGED_ROLES = ("finance_admin",)


@dataclass(frozen=True)
class Settings:
    """Configuration values that affect the published tables."""

    assumed_cac_usd: int = ASSUMED_CAC_USD
    calendar_start: date = CALENDAR_START
    calendar_end: date = CALENDAR_END
