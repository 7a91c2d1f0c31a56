"""Column expressions shared by the operators, all Spark built-ins."""

from ordermill.functions.dates import (date_to_utc_timestamp, day_diff, lit_date, lit_utc_timestamp, month_start,
                                       utc_date, utc_text)
from ordermill.functions.ordering import nulls_last_key, unpack_key
from ordermill.functions.text import html_escape, money_text, or_blank

__all__ = [
    "date_to_utc_timestamp", "day_diff", "lit_date", "lit_utc_timestamp", "month_start", "utc_date", "utc_text",
    "nulls_last_key", "unpack_key", "html_escape", "money_text", "or_blank",
]
