"""Column expressions that classify log records by the service's code table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlens.model import ERROR_TYPE, KNOWN_APP_CODES, PLACEHOLDER_CONTRACT, TAXONOMY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_of(app_name: Column | str = "AppName") -> Column:
    """Short category label (TV, Movie, Relax, Child, Sport) of an application code, else NULL.

    Matching is exact: case, spaces and Unicode all matter.
    """
    app = _col(app_name)
    expr = None
    for cat in TAXONOMY:
        cond = app.isin(*cat.app_codes)
        expr = F.when(cond, F.lit(cat.label)) if expr is None else expr.when(cond, F.lit(cat.label))
    return expr


def type_of(app_name: Column | str = "AppName") -> Column:
    """Long category label of an application code, or ``Error`` for any other code or NULL."""
    app = _col(app_name)
    expr = None
    for cat in TAXONOMY:
        cond = app.isin(*cat.app_codes)
        expr = F.when(cond, F.lit(cat.type_name)) if expr is None else expr.when(cond, F.lit(cat.type_name))
    return expr.otherwise(F.lit(ERROR_TYPE))


def label_of_type(type_name: Column | str = "Type") -> Column:
    """Short label of a long category label, NULL for ``Error``."""
    t = _col(type_name)
    expr = None
    for cat in TAXONOMY:
        cond = t == F.lit(cat.type_name)
        expr = F.when(cond, F.lit(cat.label)) if expr is None else expr.when(cond, F.lit(cat.label))
    return expr


def is_known_app(app_name: Column | str = "AppName") -> Column:
    """True only for the codes of the table; NULL codes give false."""
    return F.coalesce(_col(app_name).isin(*KNOWN_APP_CODES), F.lit(False))


def is_usable_contract(contract: Column | str = "Contract") -> Column:
    """A contract key that identifies a subscriber: not NULL and not the placeholder ``'0'``.

    Keys are opaque text: no trimming, case folding or format check.
    """
    c = _col(contract)
    return c.isNotNull() & (c != F.lit(PLACEHOLDER_CONTRACT))


def is_valid_record(contract: Column | str = "Contract", category: Column | str = "Category") -> Column:
    """A record the profile counts: a usable contract and a known category."""
    return is_usable_contract(contract) & _col(category).isNotNull()
