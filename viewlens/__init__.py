"""viewlens: viewing-log analytics for a video service on Apache Spark.

Reads daily viewing logs, cleans and categorises the records, summarises watch
time per subscriber and day, and builds one behaviour profile per subscriber,
with CSV and JDBC import and export.  Everything is composed from Spark
DataFrame operations, so the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
