"""Device jobs: devices per contract, shared boxes, and households linked through boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewlens.model import PROFILE_SCHEMA
from viewlens.operators import devices
from viewlens.operators.prepare import records
from viewlens.plans.common import VALID_SQL, log_records, log_table
from viewlens.sources.log import EmptyLogError, log_period


def contract_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices, valid records and viewing days behind each contract."""
    return devices.contract_devices(log_records(spark, tables_dir))


def shared_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device addresses reporting valid viewing under more than one contract."""
    return devices.shared_devices(log_records(spark, tables_dir))


def household_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The behaviour profile of every household or resold-box chain linked through shared devices."""
    log = log_table(spark, tables_dir)
    try:
        whole = log_period(log)
    except EmptyLogError:
        head = [T.StructField("component", T.StringType()), T.StructField("contracts", T.LongType())]
        schema = T.StructType(head + PROFILE_SCHEMA.fields[1:])
        return spark.createDataFrame([], schema)
    return devices.household_profiles(records(log), whole)


def device_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts grouped into households or resold-box chains through shared devices."""
    return devices.device_components(log_records(spark, tables_dir))


CONTRACT_DEVICES_SQL = f"""SELECT Contract, count(DISTINCT Mac) AS devices, count(*) AS records,
  count(DISTINCT Date) AS days FROM ({VALID_SQL}) GROUP BY Contract"""

SHARED_DEVICES_SQL = f"""SELECT Mac, count(DISTINCT Contract) AS contracts, list_sort(list(DISTINCT Contract)) AS contract_list,
  count(*) AS records FROM ({VALID_SQL}) WHERE Mac IS NOT NULL GROUP BY Mac HAVING count(DISTINCT Contract) >= 2"""
