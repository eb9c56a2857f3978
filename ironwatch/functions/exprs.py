"""Column expressions shared across operators.  All are built-in Spark functions (no Python on the data path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# Risk-level ranks used to route notifications; anything else (including null) ranks 0.
LEVEL_RANKS = {"CRITICAL": 4, "HIGH": 3, "MEDIUM": 2, "LOW": 1}


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm01(x, lo: float, hi: float) -> Column:
    """Linear normalisation of ``x`` from [lo, hi] into [0, 1], clamped."""
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), (col(x) - F.lit(lo)) / F.lit(hi - lo)))


def clamp01(x) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), col(x)))


def zero_if_null(x) -> Column:
    return F.coalesce(col(x).cast("double"), F.lit(0.0))


def is_finite(x) -> Column:
    """Non-null, not NaN, not +/-Infinity."""
    c = col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def round_half_up(x, digits: int) -> Column:
    """Half-up rounding like ``Math.round(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.floor(col(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def norm_text(x) -> Column:
    """Trimmed, upper-cased text (null stays null)."""
    return F.upper(F.trim(col(x)))


def level_rank(x) -> Column:
    """CRITICAL 4, HIGH 3, MEDIUM 2, LOW 1, anything else 0 (after trimming and upper-casing)."""
    level = norm_text(x)
    expr = F.lit(0)
    for name, rank in sorted(LEVEL_RANKS.items(), key=lambda kv: kv[1]):
        expr = F.when(level == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def blank(x) -> Column:
    """True when null or empty after trimming."""
    return col(x).isNull() | (F.trim(col(x)) == F.lit(""))


def epoch_ms(ts) -> Column:
    """TIMESTAMP -> epoch milliseconds (rounded down)."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1000)).cast("bigint")


def fmt(pattern: str, *cols) -> Column:
    """``String.format``-style text (half-up decimal rounding, null printed as ``null``)."""
    return F.format_string(pattern, *[col(c) for c in cols])


def clamp_dashboard_limit(limit: int | None, default: int = 20) -> int:
    """Dashboard panels: below 1 becomes 20, above 100 becomes 100."""
    n = default if limit is None else int(limit)
    if n < 1:
        return 20
    return min(n, 100)


def clamp_api_limit(limit: int | None, default: int = 50) -> int:
    """List APIs: 0 or less becomes 50, above 500 becomes 500."""
    n = default if limit is None else int(limit)
    if n <= 0:
        return 50
    return min(n, 500)
