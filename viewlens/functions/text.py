"""Text normal forms for finding near-duplicate codes and keys.

Spark has no Unicode normalisation function, so these run as Arrow-batched
pandas UDFs.  Callers apply them to distinct values after a ``groupBy``, never
to every log row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strip_space_and_format(text: str) -> str:
    start, end = 0, len(text)
    while start < end and (text[start].isspace() or unicodedata.category(text[start]) == "Cf"):
        start += 1
    while end > start and (text[end - 1].isspace() or unicodedata.category(text[end - 1]) == "Cf"):
        end -= 1
    return text[start:end]


def code_form(text: str | None) -> str | None:
    """NFKC, outer white space and format characters removed, upper case."""
    if text is None:
        return None
    return _strip_space_and_format(unicodedata.normalize("NFKC", text)).upper()


def key_form(text: str | None) -> str | None:
    """NFKC, outer white space removed, upper case."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().upper()


def _series_udf(fn):
    """An Arrow-batched UDF applying ``fn`` to each non-NULL string of a batch."""

    def apply(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return F.pandas_udf(apply, T.StringType())


def app_code_form(c: Column | str) -> Column:
    """Normal form of an application code (see ``code_form``)."""
    return _series_udf(code_form)(F.col(c) if isinstance(c, str) else c)


def contract_key_form(c: Column | str) -> Column:
    """Normal form of a contract key (see ``key_form``)."""
    return _series_udf(key_form)(F.col(c) if isinstance(c, str) else c)
