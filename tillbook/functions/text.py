"""Text masking and normalisation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

MASK_LENGTH = 5


def mask(text: Column, mask_char: str = "*") -> Column:
    """Partially mask PII, keeping the value recognisable.

    Email addresses keep their first two characters and domain; other values keep their first character.
    The mask has a fixed length, so it does not reveal the length of the original value.
    """
    mask_literal = lit(mask_char * MASK_LENGTH)
    domain_start = instr(text, "@")
    masked_email = concat(
        substring(text, 1, 2), mask_literal, substr(text, domain_start)
    )
    return when(domain_start > 0, masked_email).otherwise(
        concat(substring(text, 1, 1), mask_literal)
    )


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def extract_reason_code(reason_col: str = "reason") -> Column:
    """Extract the normalised dispute reason code, dropping any free text after the first colon."""
    return normalize_text(substring_index(reason_col, ":", 1))
