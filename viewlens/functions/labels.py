"""Row-level measures over the five category durations: total, peak, favourite and taste."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlens.model import TAXONOMY


def _cols(columns) -> list[Column]:
    names = columns or [c.column for c in TAXONOMY]
    return [F.col(c) if isinstance(c, str) else c for c in names]


def total_duration(columns=None) -> Column:
    """Sum of the five category durations of a row (in TV, Movie, Relax, Child, Sport order)."""
    return reduce(lambda a, b: a + b, _cols(columns))


def peak_duration(columns=None) -> Column:
    """Largest of the five category durations of a row."""
    return F.greatest(*_cols(columns))


def most_watch(columns=None) -> Column:
    """Label of the first category, in priority order, whose duration equals the row's peak.

    Ties go to the earlier of TV, Movie, Relax, Child, Sport; a row of zeros gives TV.
    """
    cols = _cols(columns)
    peak = F.greatest(*cols)
    expr = None
    for cat, c in zip(TAXONOMY, cols):
        cond = c == peak
        expr = F.when(cond, F.lit(cat.label)) if expr is None else expr.when(cond, F.lit(cat.label))
    return expr


def taste(columns=None, separator_first: bool = True) -> Column:
    """Labels of the categories with non-zero duration, in priority order.

    Each present label is preceded by a space, so the value starts with one
    (``' TV Relax'``), and a row of zeros gives ``''``.  Negative durations count
    as watched.  With ``separator_first=False`` the leading space is dropped.
    """
    tokens = [F.when(c != 0, F.lit(" " + cat.label)).otherwise(F.lit("")) for cat, c in zip(TAXONOMY, _cols(columns))]
    joined = F.concat(*tokens)
    return joined if separator_first else F.ltrim(joined)


def taste_size(taste_col: Column | str = "taste") -> Column:
    """Number of categories a taste string names."""
    t = F.col(taste_col) if isinstance(taste_col, str) else taste_col
    return F.size(F.split(F.trim(t), " ")) - F.when(F.trim(t) == F.lit(""), 1).otherwise(0)
