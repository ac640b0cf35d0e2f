"""Stable pseudonyms for subscriber contracts and device addresses."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.model import PLACEHOLDER_CONTRACT


def _pseudonym(text: Column, kind: str, key: bytes) -> Column:
    """``kind`` and 32 hex digits of a keyed hash (HMAC-SHA-256) of a text.

    A Python function holds the key, since a literal would show in query plans and event logs.
    """

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: kind + hmac.digest(key, f"{kind}:{t}".encode(), "sha256").hex()[:32], na_action="ignore")

    return of(text)


def pseudonymous_log(log: DataFrame, key: bytes) -> DataFrame:
    """The flat log with contracts and device addresses replaced by pseudonyms, one row per input row.

    Equal texts get equal pseudonyms under the same key.  NULL, the placeholder
    contract and all-zero addresses stay, so profiles over the result are the same.
    """
    contract, mac = F.col("_source.Contract"), F.col("_source.Mac")
    return log.select(
        F.when(contract == F.lit(PLACEHOLDER_CONTRACT), contract).otherwise(_pseudonym(contract, "c", key)).alias("Contract"),
        F.when(mac.rlike(r"^[0:]+\z"), mac).otherwise(_pseudonym(mac, "m", key)).alias("Mac"),
        F.col("_source.AppName").alias("AppName"),
        F.col("_source.TotalDuration").alias("TotalDuration"),
        "file_name",
    )
