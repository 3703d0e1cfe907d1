"""Column expressions for text cleaning, parsing and date parts.

All are native Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.numeric import if_else

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  Exponents, thousands separators and suffix letters are refused.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Entity-matching key: every Unicode white-space character removed, then lower-cased.

    ``(?U)`` switches Java's ``\\s`` to the Unicode White_Space property, so
    non-breaking and other wide spaces go too.
    """
    return F.lower(F.regexp_replace(_col(c), r"(?U)\s", ""))


def parse_decimal(c: Column | str) -> Column:
    """Text to double when it is a plain decimal number, else null.

    ``try_cast`` alone accepts Java suffixes such as ``12d``; the pattern check
    makes dirty text null instead.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_share(c: Column | str) -> Column:
    """Percent share text to double; ``N/A``, null and non-numbers give null."""
    return parse_decimal(c)


def strip_amount_text(c: Column | str) -> Column:
    """Removes every letter and horizontal blank, as in ``USD 12.50`` -> ``12.50``."""
    return F.regexp_replace(_col(c), r"[\p{L}\h]", "")


def parse_amount(c: Column | str) -> Column:
    """Amount text mixed with currency letters to double.

    Letters and blanks are removed; anything else left over, such as a
    thousands comma, makes the value null.
    """
    s = strip_amount_text(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def method_family(c: Column | str) -> Column:
    """``IRB`` stays; any other method becomes its characters 2 to 4 (``AIRB`` -> ``IRB``)."""
    c = _col(c)
    return F.when(c == "IRB", c).otherwise(F.substring(c, 2, 3))


def composite_key(*cols: Column | str) -> Column:
    """Concatenation with no separator, where a null prints as ``NA``."""
    return F.concat(*[F.coalesce(_col(c).cast("string"), F.lit("NA")) for c in cols])


def fiscal_year(year: Column | str, month: Column | str, start: int = 6) -> Column:
    """Year of a fiscal year starting in ``start``: earlier months belong to the previous year.

    A null month leaves the year as it is.
    """
    year, month = _col(year), _col(month)
    return F.when(month.isNull(), year).when(month < start, year - 1).otherwise(year).cast("int")


def date_fiscal_parts(d: Column | str, start: int = 6) -> tuple[Column, Column]:
    """(fiscal year, calendar month) of a date column; both null for a null date."""
    d = _col(d)
    month = F.month(d)
    return fiscal_year(F.year(d), month, start), month.cast("int")


def dayfirst_fiscal_parts(text: Column | str, start: int = 6) -> tuple[Column, Column]:
    """(fiscal year, month) of day-first text such as ``31/12/2015``.

    The year is the last four characters; the month is characters 4-5 when they
    are digits.  A bare year such as ``2015`` keeps its year with a null month.
    """
    t = F.trim(_col(text))
    year_txt = F.substring(t, -4, 4)
    year = F.when(year_txt.rlike(r"^[0-9]{4}$"), year_txt.cast("int"))
    month_txt = F.substring(t, 4, 2)
    month = F.when(month_txt.rlike(r"^[0-9]{2}$"), month_txt.cast("int"))
    return fiscal_year(year, month, start), month


def dayfirst_readable(text: Column | str) -> Column:
    """True when the text is ``dd/mm/yyyy`` or a four-digit year."""
    t = _col(text)
    return F.coalesce(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$") | t.rlike(r"^[0-9]{4}$"), F.lit(False))


def normalize_country(c: Column | str) -> Column:
    """Country text compared without surrounding blanks or letter case."""
    return F.upper(F.trim(_col(c)))


def remap_codes(c: Column | str, members: list, code) -> Column:
    """Values in ``members`` become ``code``; others are kept (``isin`` is false on null)."""
    c = _col(c)
    return F.when(c.isin(members), F.lit(code)).otherwise(c)


def flag_since(time: Column | str, start: Column | str) -> Column:
    """1 from ``start`` on, 0 before, null when either side is null."""
    t, s = _col(time), _col(start)
    return if_else(t >= s, F.lit(1), F.lit(0)).cast("int")
