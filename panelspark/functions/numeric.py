"""Null-aware arithmetic column expressions.

Rules: a conditional with a null condition yields null; a division by zero or
by null yields null (never an error, never infinity); a log is defined only on
positive values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_else(cond: Column, yes: Column, no: Column) -> Column:
    """``cond ? yes : no`` that yields null when ``cond`` is null."""
    return F.when(cond, yes).when(~cond, no)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den; null when either is null or den is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def safe_log(c: Column | str) -> Column:
    """Natural log, null unless the value is positive."""
    c = _col(c)
    return F.when(c > 0, F.log(c.cast("double")))


def pct_to_fraction(c: Column | str) -> Column:
    return _col(c).cast("double") / 100.0


def round_even(c: Column | str, digits: int = 0) -> Column:
    """Rounds half to even (2.5 -> 2), as statistical tables do."""
    return F.bround(_col(c), digits)


def deflate(amount: Column | str, price_index: Column | str) -> Column:
    """Real amount: 100 * amount / index; null when the index is null or 0."""
    return ratio(F.lit(100.0) * _col(amount), price_index)


def allocate(total: Column | str, share_pct: Column | str) -> Column:
    """A participant's part of a total: total * share / 100."""
    return _col(total) * _col(share_pct) / 100.0


def risk_weight(rwa: Column | str, ead: Column | str) -> Column:
    """RWA / EAD, null when either is 0 or null."""
    rwa, ead = _col(rwa), _col(ead)
    return F.when((rwa != 0) & (ead != 0), rwa / ead)


def effective_rw(rw: Column | str, irb: Column | str) -> Column:
    """Risk-weight with standardised banks counted as 1: 1 when irb = 0, null when irb is null."""
    irb = _col(irb)
    return F.when(irb == 0, F.lit(1.0)).when(irb.isNotNull(), _col(rw))


def finite(c: Column | str) -> Column:
    """Turns NaN and infinities into null."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
