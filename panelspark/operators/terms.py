"""Interaction terms stated as data: products of powers of columns, and the instruments that belong to them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    """A column ``name``: the product of the columns ``factors``, each repeated as often as its power."""

    name: str
    factors: tuple[str, ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a * b, [F.col(f).cast("double") for f in self.factors])


def term(name: str, **powers: int) -> Term:
    """``term("size_sq", size=2)`` is the square of ``size``."""
    return Term(name, tuple(column for column, power in powers.items() for _ in range(power)))


def moderated(moderator: Term, endogenous: str, instrument: str) -> tuple[Term, Term]:
    """The endogenous column times a moderator, and the instrument for it: the excluded one times the same moderator."""
    return tuple(Term(f"{column}_x_{moderator.name}", (column, *moderator.factors)) for column in (endogenous, instrument))


def with_terms(df: DataFrame, terms: list[Term]) -> DataFrame:
    """``df`` with a column for each term; null where a factor is null."""
    return df.withColumns({t.name: t.column() for t in terms})
