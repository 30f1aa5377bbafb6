"""Comparing a Spark result with expected rows, as multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import re


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str) and '"totalAmount":' in v:  # emitted messages hold sums, which depend on order in the last digits
        return re.sub(r'(?<="totalAmount":)-?[0-9.]+(E-?[0-9]+)?', lambda m: format(float(m[0]), ".9g"), v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return _norm(a) == _norm(b)


def _sort_key(row):
    return tuple((x is None, str(_norm(x)) if not isinstance(_norm(x), (int, float)) else _norm(x)) for x in row)


def diff_rows(actual: list[tuple], expected: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they agree."""
    problems = []
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            problems.append(f"{ra} != {re_}")
            if len(problems) > limit:
                break
    return problems


def keyed_diff(actual: list[tuple], expected: list[tuple], key_len: int, limit: int = 5) -> list[str]:
    """Differences keyed on the first ``key_len`` columns."""
    ka = {tuple(_norm(x) for x in r[:key_len]): r for r in actual}
    ke = {tuple(_norm(x) for x in r[:key_len]): r for r in expected}
    problems = []
    if len(ka) != len(actual):
        problems.append("duplicate keys in actual")
    for k in set(ka) | set(ke):
        ra, re_ = ka.get(k), ke.get(k)
        if ra is None or re_ is None or not all(_close(x, y) for x, y in zip(ra, re_)):
            problems.append(f"{k}: {ra} != {re_}")
            if len(problems) > limit:
                break
    return problems
