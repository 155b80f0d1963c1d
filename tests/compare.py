"""Row comparison for query results: order-insensitive, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _sort_key(row: Sequence) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 4):+024.4f}"))
        elif isinstance(v, (int, datetime.date, datetime.datetime)):
            out.append((1, f"{v!s:>40}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Asserts two row collections hold the same rows, ignoring order."""
    got = sorted((tuple(r) for r in actual), key=_sort_key)
    want = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want, strict=True):
        assert len(g) == len(w) and all(_same_value(x, y) for x, y in zip(g, w, strict=True)), f"{g} != {w}"
