"""Record-level and data-quality jobs over the loaded log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.functions import day_of_file, is_valid_record
from viewlens.operators import quality
from viewlens.operators.prepare import categorize, flatten_payload as flatten, records, typed_valid_records
from viewlens.operators.usage import category_usage as sum_by_type
from viewlens.operators.usage import pivot_categories as widen
from viewlens.plans.common import RECORDS_SQL, log_table
from viewlens.sources.log import read_table
from viewlens.sources.tables import materialize


def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log record's payload as flat columns, envelope dropped."""
    return flatten(log_table(spark, tables_dir))


def categorize_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flat log record with its long category label (``Error`` when unknown)."""
    return categorize(flatten(log_table(spark, tables_dir)))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a usable contract and a known category: Contract, Type, TotalDuration, Date."""
    return typed_valid_records(log_table(spark, tables_dir))


def category_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch time per contract and long category label over the whole log."""
    return sum_by_type(typed_valid_records(log_table(spark, tables_dir)))


def pivot_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-log watch time per contract as five category columns, pivoted from the long form."""
    return widen(sum_by_type(typed_valid_records(log_table(spark, tables_dir))))


def distinct_app_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application codes present in the log, how often, and whether the code table knows them."""
    return quality.distinct_app_codes(log_table(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A repeatable first page of flat log records in record-id order.

    ``orderBy`` + ``limit`` plans as a per-partition top-n, so no full sort of
    the log happens; numbering the n rows afterwards is a single small task.
    """
    keys = [
        F.col("_id").asc_nulls_first(),
        F.col("landed_at").asc_nulls_first(),
        F.col("AppName").asc_nulls_first(),
        F.col("Contract").asc_nulls_first(),
        F.col("Mac").asc_nulls_first(),
        F.col("TotalDuration").asc_nulls_first(),
    ]
    flat = log_table(spark, tables_dir).select("_id", "landed_at", "_source.*")
    page = flat.orderBy(*keys).limit(n)
    return page.select(
        F.row_number().over(Window.orderBy(*keys)).cast("int").alias("pos"),
        "_id",
        "AppName",
        "Contract",
        "Mac",
        "TotalDuration",
    )


def file_day_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct daily file names of the log and the landing area, with the date each names."""
    names = (
        log_table(spark, tables_dir)
        .select("file_name")
        .unionByName(read_table(spark, tables_dir, "landing_lines").select("file_name"))
        .distinct()
    )
    return names.select("file_name", day_of_file("file_name").alias("Date"))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid records and distinct contracts per daily file."""
    recs = records(log_table(spark, tables_dir), "file_name")
    return recs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_valid_record("Contract", "Category")).alias("valid"),
        F.countDistinct("Contract").alias("contracts"),
    )


def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality problem counts per daily log file."""
    return quality.quality_report(log_table(spark, tables_dir))


def invalid_record_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes every rejected log record, with its first failing check, to a quarantine table."""
    rejected = quality.rejected_records(log_table(spark, tables_dir))
    return materialize(spark, rejected, "quarantine", out_path)


def duplicate_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids occurring more than once, and how their copies differ."""
    return quality.duplicate_ids(log_table(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: rows landing late and how late the latest came."""
    return quality.late_arrivals(log_table(spark, tables_dir))


def mac_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device address format classes and their counts."""
    return quality.mac_format_audit(log_table(spark, tables_dir))


def app_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw application codes that are near-misses of known codes."""
    return quality.app_code_variants(log_table(spark, tables_dir))


def contract_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract keys differing from another only by case, outer spaces or character width."""
    return quality.contract_key_variants(log_table(spark, tables_dir))


def dedup_log(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the log reduced to one current row per record id, latest landing winning."""
    current = quality.latest_copy_per_id(log_table(spark, tables_dir))
    return materialize(spark, current, "dedup-log", out_path)


def too_late_rows(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the log rows landing too late for the streaming daily summary to a side table."""
    late = quality.too_late_rows(log_table(spark, tables_dir), allowed_days=3)
    return materialize(spark, late, "too-late", out_path)


FLATTEN_PAYLOAD_SQL = "SELECT _source.AppName AS AppName, _source.Contract AS Contract, _source.Mac AS Mac, _source.TotalDuration AS TotalDuration FROM watch_log"

_TYPE_SQL = """CASE WHEN _source.AppName IN ('CHANNEL', 'KPLUS', 'KPlus') THEN 'Truyền Hình'
  WHEN _source.AppName IN ('VOD', 'FIMS') THEN 'Phim Truyện' WHEN _source.AppName = 'RELAX' THEN 'Giải Trí'
  WHEN _source.AppName = 'CHILD' THEN 'Thiếu Nhi' WHEN _source.AppName = 'SPORT' THEN 'Thể Thao' ELSE 'Error' END"""

CATEGORIZE_APP_SQL = f"""SELECT _source.AppName AS AppName, _source.Contract AS Contract, _source.Mac AS Mac,
  _source.TotalDuration AS TotalDuration, {_TYPE_SQL} AS Type FROM watch_log"""

VALID_RECORDS_SQL = f"""SELECT Contract, Type, TotalDuration, Date FROM (
  SELECT _source.Contract AS Contract, {_TYPE_SQL} AS Type, _source.TotalDuration AS TotalDuration,
    CAST(try_strptime(regexp_extract(file_name, '^([0-9]{{8}})\\.json$', 1), '%Y%m%d') AS DATE) AS Date
  FROM watch_log) WHERE Contract IS NOT NULL AND Contract <> '0' AND Type <> 'Error'"""

CATEGORY_USAGE_SQL = f"""SELECT Contract, Type, CAST(sum(TotalDuration) AS BIGINT) AS TotalDuration
  FROM ({VALID_RECORDS_SQL}) GROUP BY Contract, Type"""

DISTINCT_APP_CODES_SQL = """SELECT _source.AppName AS AppName, count(*) AS records,
  coalesce(_source.AppName IN ('CHANNEL', 'KPLUS', 'KPlus', 'VOD', 'FIMS', 'RELAX', 'CHILD', 'SPORT'), false) AS known
  FROM watch_log GROUP BY 1"""

PREVIEW_ROWS_SQL = """SELECT CAST(row_number() OVER (ORDER BY _id NULLS FIRST, landed_at NULLS FIRST,
    _source.AppName NULLS FIRST, _source.Contract NULLS FIRST, _source.Mac NULLS FIRST,
    _source.TotalDuration NULLS FIRST) AS INTEGER) AS pos,
  _id, _source.AppName AS AppName, _source.Contract AS Contract, _source.Mac AS Mac, _source.TotalDuration AS TotalDuration
  FROM watch_log QUALIFY pos <= 20"""

FILE_DAY_PARSE_SQL = r"""SELECT file_name,
  CAST(try_strptime(regexp_extract(file_name, '^([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS Date
  FROM (SELECT file_name FROM watch_log UNION SELECT file_name FROM landing_lines)"""

FILE_ROW_COUNTS_SQL = f"""SELECT file_name, count(*) AS rows,
  count(*) FILTER (WHERE Contract IS NOT NULL AND Contract <> '0' AND Category IS NOT NULL) AS valid,
  count(DISTINCT Contract) AS contracts FROM ({RECORDS_SQL}) GROUP BY file_name"""

LOG_QUALITY_REPORT_SQL = """
WITH ids AS (SELECT _id, count(*) AS n FROM watch_log GROUP BY _id),
d AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM watch_log) GROUP BY file_name)
SELECT w.file_name, count(*) AS rows,
  count(*) FILTER (WHERE w._source IS NULL) AS null_source,
  count(*) FILTER (WHERE w._source.Contract IS NULL) AS null_contract,
  count(*) FILTER (WHERE w._source.Contract = '0') AS zero_contract,
  count(*) FILTER (WHERE coalesce(w._source.AppName NOT IN ('CHANNEL', 'KPLUS', 'KPlus', 'VOD', 'FIMS', 'RELAX',
    'CHILD', 'SPORT'), true)) AS no_category,
  count(*) FILTER (WHERE w._source.TotalDuration IS NULL) AS null_duration,
  count(*) FILTER (WHERE w._source.TotalDuration < 0) AS negative_duration,
  count(*) FILTER (WHERE w._source.TotalDuration = 0) AS zero_duration,
  count(*) FILTER (WHERE w._source.TotalDuration > 86400) AS over_day_duration,
  count(*) - any_value(d.n) AS extra_copies,
  count(*) FILTER (WHERE ids.n > 1) AS repeated_ids
FROM watch_log w JOIN ids USING (_id) JOIN d USING (file_name) GROUP BY w.file_name
"""

INVALID_RECORD_QUARANTINE_SQL = f"""SELECT _id, file_name, landed_at,
  CASE WHEN Contract IS NULL THEN 'null_contract' WHEN Contract = '0' THEN 'zero_contract' ELSE 'no_category' END AS reason
  FROM ({RECORDS_SQL}) WHERE Contract IS NULL OR Contract = '0' OR Category IS NULL"""

DUPLICATE_ID_REPORT_SQL = """SELECT _id, count(*) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM watch_log w WHERE w._id = o._id)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT _source FROM watch_log w WHERE w._id = o._id)) AS distinct_payloads,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM watch_log o GROUP BY _id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = f"""SELECT file_name, count(*) AS rows,
  count(*) FILTER (WHERE landed_at >= CAST(Date + 2 AS TIMESTAMP)) AS late_rows,
  CAST(greatest(floor(epoch(max(landed_at) - CAST(Date + 1 AS TIMESTAMP)) / 86400), 0) AS INTEGER) AS max_days_late,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
  FROM ({RECORDS_SQL}) GROUP BY file_name, Date"""

MAC_FORMAT_AUDIT_SQL = r"""SELECT CASE WHEN m IS NULL THEN 'null'
    WHEN regexp_full_match(m, '[0:]+') THEN 'all_zero'
    WHEN regexp_full_match(m, '[0-9A-F]{12}') THEN 'upper_hex'
    WHEN regexp_full_match(m, '[0-9A-Fa-f]{12}') AND regexp_matches(m, '[a-f]') THEN 'lower_hex'
    WHEN regexp_full_match(m, '[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}') THEN 'colon_hex'
    ELSE 'other' END AS mac_class, count(*) AS records, count(DISTINCT c) AS contracts
  FROM (SELECT _source.Mac AS m, _source.Contract AS c FROM watch_log) GROUP BY 1"""

DEDUP_LOG_SQL = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY landed_at DESC,
    _source.TotalDuration DESC NULLS LAST, _source.AppName DESC NULLS LAST, _source.Contract DESC NULLS LAST,
    _source.Mac DESC NULLS LAST, _index DESC NULLS LAST, _score DESC NULLS LAST, _type DESC NULLS LAST,
    file_name DESC NULLS LAST) AS rn FROM watch_log) WHERE rn = 1"""

TOO_LATE_ROWS_SQL = f"""SELECT _id, file_name, landed_at,
  CAST(floor(epoch(landed_at - CAST(Date + 1 AS TIMESTAMP)) / 3600) AS BIGINT) AS hours_late
  FROM ({RECORDS_SQL}) WHERE landed_at >= CAST(Date + 3 AS TIMESTAMP)"""

PIVOT_CATEGORIES_SQL = f"""SELECT Contract,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Type = 'Truyền Hình'), 0) AS BIGINT) AS TVDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Type = 'Phim Truyện'), 0) AS BIGINT) AS MovieDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Type = 'Giải Trí'), 0) AS BIGINT) AS RelaxDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Type = 'Thiếu Nhi'), 0) AS BIGINT) AS ChildDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Type = 'Thể Thao'), 0) AS BIGINT) AS SportDuration
  FROM ({VALID_RECORDS_SQL}) GROUP BY Contract"""
