"""Exact rounding of ratios and percentages.

Ratios of integers are rounded with integer arithmetic on ``decimal(38,0)``, so half-up
and half-even results are exact and never depend on binary floating point or on the
scale Spark picks for a decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wide(c) -> Column:
    return _col(c).cast(_WIDE)


def half_up(c, scale: int = 0, out: str | None = None) -> Column:
    """Round half away from zero (``round`` on decimals and doubles)."""
    r = F.round(_col(c), scale)
    return r.cast(out) if out else r


def _scaled(k: Column, scale: int, out: str | None) -> Column:
    if scale == 0:
        return k.cast(out or "bigint")
    return (k.cast(f"decimal(38,{scale})") / F.lit(10 ** scale).cast(_WIDE)).cast(out or f"decimal(20,{scale})")


def _quotient(n: Column, d: Column) -> Column:
    """The whole quotient. Without its remainder the division is exact, where a decimal
    division with one would round at its sixth place."""
    n, d = n.cast(_WIDE), F.nullif(d.cast(_WIDE), F.lit(0).cast(_WIDE))
    return ((n - n % d) / d).cast(_WIDE)


def ratio_half_up(num, den, scale: int = 0, out: str | None = None, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places, exactly.
    NULL when ``den`` is 0 or NULL; ``den`` must be positive otherwise."""
    n, d = _wide(num), _wide(den)
    m = F.lit(2 * factor * 10 ** scale).cast(_WIDE)
    k = _quotient(F.abs(n) * m + d, F.lit(2).cast(_WIDE) * d) * F.signum(n).cast(_WIDE)
    return _scaled(F.when(d != 0, k), scale, out)


def ratio_half_even(num, den, scale: int = 0, out: str | None = None, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half-to-even, exactly; NULL when ``den`` is 0 or NULL.
    ``num`` must be non-negative and ``den`` positive."""
    n = _wide(num) * F.lit(factor * 10 ** scale).cast(_WIDE)
    d = _wide(den)
    q = _quotient(n, d)
    r = n - q * d
    k = (F.when(r * 2 > d, q + 1).when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), q + 1).otherwise(q))
    return _scaled(F.when(d != 0, k), scale, out)


def pct_half_up(num, den, scale: int = 0, out: str | None = None) -> Column:
    """Percentage ``100 * num / den`` rounded half-up."""
    return ratio_half_up(num, den, scale, out, factor=100)
