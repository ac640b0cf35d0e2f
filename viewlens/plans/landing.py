"""Jobs over newly landed JSON lines and the daily load's ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlens.model import PROFILE_SCHEMA, Period
from viewlens.operators import landing as ops
from viewlens.operators import loads
from viewlens.operators.prepare import records
from viewlens.operators.profile import customer_profile as build_profile
from viewlens.operators.usage import daily_summary
from viewlens.plans.common import log_table
from viewlens.sources import landing as src
from viewlens.sources.log import EmptyLogError, log_period, read_table, select_period
from viewlens.sources.tables import materialize, write_parquet
from viewlens.session import work_dir


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.classify_lines(read_table(spark, tables_dir, "landing_lines"))


def landed_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of good landed lines in the loaded log's layout."""
    return src.as_log_rows(src.parse_good_lines(_classified(spark, tables_dir)))


def landing_json_load(
    spark: SparkSession, tables_dir: str, log_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Parses landed lines with the declared schema, quarantines bad lines and appends good records to a log table.

    Returns the parsed records with their ``line_id``.  The parse is written
    once to a staging table, and both the append and the result read it, so
    the lines are parsed once however the result is used.
    """
    classified = _classified(spark, tables_dir)
    staged = materialize(spark, src.parse_good_lines(classified), "landed-records")
    write_parquet(src.bad_lines(classified), quarantine_path or work_dir(spark, "landing-quarantine"))
    write_parquet(src.as_log_rows(staged), log_path or work_dir(spark, "log"), mode="append")
    return staged


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that cannot be read as one log record."""
    return src.bad_lines(_classified(spark, tables_dir))


def landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines that parse, fail, are blank or repeat."""
    return ops.landing_file_report(_classified(spark, tables_dir))


def daily_summary_merge(spark: SparkSession, tables_dir: str, stored_path: str | None = None) -> DataFrame:
    """The stored daily summary with the daily summaries of newly landed lines merged in.

    Without ``stored_path`` the stored table is first built from the log in a
    new work folder.  Only contract-days the landed lines touch change, and a
    rerun over the same lines adds nothing (see ``loads.merge_landed_lines``).
    """
    if stored_path is None:
        stored_path = work_dir(spark, "daily-summary")
        loads.store_summary(spark, daily_summary(records(log_table(spark, tables_dir))), stored_path)
    landed = src.parse_good_lines(_classified(spark, tables_dir))
    return loads.merge_landed_lines(spark, stored_path, landed)


def resume_daily_load(
    spark: SparkSession, tables_dir: str, ledger_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Runs the daily summary load for every file the ledger does not mark done, and returns its output.

    New ledger rows go to ``ledger_path`` (next to the given ledger table);
    output goes under ``output_path`` by run and file.
    """
    root = work_dir(spark, "daily-load")
    ledger_path = ledger_path or f"{root}/ledger"
    output_path = output_path or f"{root}/summaries"
    both = log_table(spark, tables_dir).unionByName(landed_log_rows(spark, tables_dir))
    base = read_table(spark, tables_dir, "load_ledger")
    loads.resume_daily_load(spark, both, ledger_path, output_path, base_ledger=base)
    return loads.loaded_summaries(spark, ledger_path, output_path)


def rolling_profile_refresh(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """The behaviour profile over the ``days`` days ending at the newest day, landed lines included."""
    both = log_table(spark, tables_dir).unionByName(landed_log_rows(spark, tables_dir))
    try:
        newest = log_period(both).end
    except EmptyLogError:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    period = Period(newest - dt.timedelta(days=days - 1), newest)
    return build_profile(records(select_period(both, period, require_all_days=False)), period)


def resume_file_load(
    spark: SparkSession, tables_dir: str, ledger_path: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Processes the daily files that a stopped run of the daily summary load left over, and lists them.

    Each file is shown with its last status before this load and its number of rows.
    See ``resume_daily_load`` for the paths.
    """
    files = log_table(spark, tables_dir).select("file_name").unionByName(
        read_table(spark, tables_dir, "landing_lines").select("file_name")
    )
    ledger = read_table(spark, tables_dir, "load_ledger")
    if ledger_path is not None:
        ledger = loads.current_ledger(spark, ledger_path, base=ledger)
    pending = materialize(spark, ops.pending_files(files, ledger), "pending-files")
    resume_daily_load(spark, tables_dir, ledger_path, output_path)
    return pending


def ledger_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of the daily load from its ledger, showing runs that stopped part way."""
    return ops.ledger_runs(read_table(spark, tables_dir, "load_ledger"))


# Reference SQL (DuckDB) of landed lines with their class and stripped text.
CLASSIFIED_SQL = r"""SELECT *, CASE WHEN s = '' THEN 'blank'
    WHEN json_valid(s) AND left(s, 1) = '{' THEN 'good' ELSE 'bad' END AS line_class
  FROM (SELECT *, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS s FROM landing_lines)"""

LANDING_QUARANTINE_SQL = f"SELECT line_id, file_name, line_no, line FROM ({CLASSIFIED_SQL}) WHERE line_class = 'bad'"

LANDING_FILE_REPORT_SQL = f"""SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line_class = 'blank') AS blank,
  count(*) FILTER (WHERE line_class = 'bad') AS bad, count(*) FILTER (WHERE line_class = 'good') AS good,
  count(*) FILTER (WHERE line_no > first_no) AS repeated_lines,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM (SELECT *, min(line_no) OVER (PARTITION BY file_name, line) AS first_no FROM ({CLASSIFIED_SQL}))
  GROUP BY file_name"""

_TEXT = "CASE WHEN json_type(s, '{p}') = 'VARCHAR' THEN json_extract_string(s, '{p}') END"
_INT = "CASE WHEN json_type(s, '{p}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(s, '{p}') AS BIGINT) END"

LANDING_JSON_LOAD_SQL = f"""SELECT line_id, {_TEXT.format(p='$._id')} AS _id, {_TEXT.format(p='$._index')} AS _index,
  {_INT.format(p='$._score')} AS _score,
  CASE WHEN json_type(s, '$._source') = 'OBJECT' THEN struct_pack(
    AppName := {_TEXT.format(p='$._source.AppName')}, Contract := {_TEXT.format(p='$._source.Contract')},
    Mac := {_TEXT.format(p='$._source.Mac')}, TotalDuration := {_INT.format(p='$._source.TotalDuration')}) END AS _source,
  {_TEXT.format(p='$._type')} AS _type, file_name, landed_at
  FROM ({CLASSIFIED_SQL}) WHERE line_class = 'good'"""

RESUME_FILE_LOAD_SQL = """WITH f AS (SELECT file_name, count(*) AS rows FROM (SELECT file_name FROM watch_log
    UNION ALL SELECT file_name FROM landing_lines) GROUP BY file_name),
  l AS (SELECT file_name, arg_max(status, started_at) AS last_status, bool_or(status = 'done') AS done
    FROM load_ledger GROUP BY file_name)
SELECT f.file_name, l.last_status, f.rows FROM f LEFT JOIN l USING (file_name) WHERE NOT coalesce(l.done, false)"""

LEDGER_RUN_SUMMARY_SQL = """SELECT run_id, count(*) AS files, count(*) FILTER (WHERE status = 'done') AS done,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'running') AS running,
  min(started_at) AS started_at, max(finished_at) AS finished_at,
  coalesce(bool_or(status = 'running' AND finished_at IS NULL), false) AS stopped
  FROM load_ledger GROUP BY run_id"""
