"""Date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# End date that marks the open (current) row of an effective-dated history.
OPEN_END = dt.date(9999, 1, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_years(c, years: int, open_end: dt.date = OPEN_END) -> Column:
    """Moves a date by whole calendar years (29 February becomes 28 February) and leaves the
    open-end marker alone."""
    c = _col(c)
    return F.when(c == F.lit(open_end), c).otherwise(F.add_months(c, 12 * years))


def period_start(d, anchor: dt.date, days: int = 7) -> Column:
    """Start of the ``days``-long period holding ``d``, counted from ``anchor`` (also before it)."""
    d = _col(d)
    offset = F.pmod(F.datediff(d, F.lit(anchor)), F.lit(days))
    return F.date_sub(d, offset)
