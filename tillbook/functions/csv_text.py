"""Strict parsing of individual CSV lines and their field values.

Spark's built-in CSV parser repairs bad quoting and accepts many number and timestamp formats. Invalid
lines from processors must be rejected instead, so that the processor can be asked to resend them.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# RFC 4180 field content. Possessive quantifiers never backtrack, so lines of any length are safe.
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_UNQUOTED_TEXT = '[^",]*+'
# Both patterns expect a trailing comma after the last field.
_WELL_FORMED_LINE = rf'\A(?:(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT}),)++\z'
_FIELD = f'"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})"?,'

# The only accepted format for each non-string type. Year 0000 is not a valid calendar year.
TYPE_PATTERNS = {
    "bigint": "-?[0-9]{1,12}",
    "decimal(18,6)": "[0-9]{1,12}(?:[.][0-9]{1,6})?",
    "timestamp_ntz": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_fields(line_col: str) -> Column:
    """Split a CSV line into an array of fields for `get_field_text`; null if the quoting is malformed."""
    return expr(f"""
        CASE
            WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
            WHEN ({line_col} || ',') RLIKE r'{_WELL_FORMED_LINE}' THEN regexp_extract_all({line_col} || ',', '{_FIELD}')
        END""")


def get_field_text(fields_col: str, position: str) -> Column:
    """Return the unescaped field at a 1-based position; null if it is empty or missing."""
    return expr(
        f"""nullif(replace(get({fields_col}, {position} - 1), '""', '"'), '')"""
    )


def parse_strictly(text_col: str, dtype: str) -> Column:
    """Parse `text_col` as `dtype`; null if the format is wrong or the timestamp is invalid."""
    if dtype == "string":
        return expr(text_col)
    return expr(
        rf"if({text_col} RLIKE r'\A{TYPE_PATTERNS[dtype]}\z', try_cast({text_col} AS {dtype}), NULL)"
    )
