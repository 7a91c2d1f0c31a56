"""Multiset comparison of Spark rows with DuckDB rows, tolerant to float rounding and type widening.

Rows are grouped by their exact (non-float) fields; inside a group both sides are sorted by their floats and
compared pairwise with a relative tolerance, so a different summation order never flips a match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import defaultdict

REL_TOL = 1e-9
ABS_TOL = 1e-9


class Num(float):
    """A float compared with tolerance; exact fields stay in the row's group signature."""


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if f.is_integer() and abs(f) < 2 ** 53:
            return int(f)
        return Num(f)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _split(row):
    sig = tuple("~" if isinstance(x, Num) else x for x in row)
    nums = tuple(float(x) for x in row if isinstance(x, Num))
    return sig, nums


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duckdb(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def _close(a, b):
    return all(math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL) for x, y in zip(a, b))


def diff(a, b, limit=8):
    """Rows only in a and rows only in b, for assertion messages; both empty when the multisets match.

    A float column that is integral on one side and fractional on the other is compared as a float.
    """
    def groups(rows):
        g = defaultdict(list)
        for r in rows:
            widened = tuple(Num(x) if isinstance(x, int) and not isinstance(x, bool) else x for x in r)
            sig, nums = _split(widened)
            g[sig].append((nums, r))
        return g

    ga, gb = groups(a), groups(b)
    only_a, only_b = [], []
    for sig in set(ga) | set(gb):
        xa = sorted(ga.get(sig, []), key=lambda t: t[0])
        xb = sorted(gb.get(sig, []), key=lambda t: t[0])
        i = j = 0
        while i < len(xa) and j < len(xb):
            if _close(xa[i][0], xb[j][0]):
                i += 1
                j += 1
            elif xa[i][0] < xb[j][0]:
                only_a.append(xa[i][1])
                i += 1
            else:
                only_b.append(xb[j][1])
                j += 1
        only_a.extend(r for _, r in xa[i:])
        only_b.extend(r for _, r in xb[j:])
    return only_a[:limit], only_b[:limit]


def same_rows(a, b) -> bool:
    only_a, only_b = diff(a, b)
    return len(a) == len(b) and not only_a and not only_b
