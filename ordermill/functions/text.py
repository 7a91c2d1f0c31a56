"""Text helpers as column expressions: HTML escaping and money formatting for messages, signatures for comparing texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML escapes, in the order they must be applied ('&' first so later entities are not escaped twice).
HTML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def html_escape(c) -> Column:
    """Escape &, <, >, double and single quotes; NULL stays NULL."""
    out = _col(c)
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def or_blank(c, blank: str = "") -> Column:
    """NULL-safe text for message bodies."""
    return F.coalesce(_col(c), F.lit(blank))


def money_text(c) -> Column:
    """Amount with two decimals and no grouping or exponent (``12345678.90``); NULL and NaN give ''."""
    value = _col(c)
    return F.when(value.isNull() | F.isnan(value), F.lit("")).otherwise(
        F.format_string("%.2f", value))


def pair_bits(column: str) -> Column:
    """64 bits of a text: one for each hash of two neighbouring characters, set if an odd number of pairs has it."""
    return F.expr(f"""aggregate(split({column}, ''), named_struct('last', '', 'bits', 0L), (s, c) -> named_struct(
        'last', c, 'bits', s.bits ^ shiftleft(1L, pmod(hash(s.last, c), 64))), s -> s.bits)""")
