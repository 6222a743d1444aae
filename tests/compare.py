"""Row comparison between a Spark result and a DuckDB result."""

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return (1, float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    if v is None:
        return (0, "")
    return (3, str(v))


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in row) for row in con.sql(sql).fetchall()]


def assert_same_rows(df, con, sql, rel=1e-9):
    """Multiset equality of rows; floats match to a relative tolerance."""
    got = sorted(spark_rows(df), key=_coarse)
    want = sorted(duck_rows(con, sql), key=_coarse)
    exact_missing = Counter(want) - Counter(got)
    exact_extra = Counter(got) - Counter(want)
    if exact_missing or exact_extra:
        missing = list(exact_missing.elements())
        extra = list(exact_extra.elements())
        assert len(missing) == len(extra), (
            f"{len(missing)} rows missing, e.g. {missing[:3]}; {len(extra)} extra, e.g. {extra[:3]}")
        missing.sort(key=_coarse)
        extra.sort(key=_coarse)
        bad = [(m, e) for m, e in zip(missing, extra) if not _close(m, e, rel)]
        assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return len(got)
