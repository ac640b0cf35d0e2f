"""Jobs over the previous behaviour export: typing, validation, upsert and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlens.model import PROFILE_SCHEMA
from viewlens.operators import snapshot as snap
from viewlens.operators.prepare import records
from viewlens.operators.profile import lifetime_profile as build_lifetime
from viewlens.plans.common import RECORDS_SQL, log_table
from viewlens.plans.profiles import CUSTOMER_PROFILE_SQL, customer_profile
from viewlens.session import work_dir
from viewlens.sources.log import EmptyLogError, log_period, read_log, read_table, table_path
from viewlens.sources.tables import materialize
from viewlens.sources.versions import replace_table


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profile_snapshot")


def snapshot_typed_load(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The previous export in the profile's types; rows that do not type go to a quarantine table."""
    typed, rejected = snap.type_snapshot(_snapshot(spark, tables_dir))
    materialize(spark, rejected, "snapshot-quarantine", quarantine_path)
    return typed


def snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing row of the previous export with all its reasons."""
    return snap.validation_reasons(_snapshot(spark, tables_dir))


def _previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed, _ = snap.type_snapshot(_snapshot(spark, tables_dir))
    return snap.latest_per_contract(typed)


def profile_upsert(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Merges this period's profiles into the published behaviour table and stores the result.

    The merged rows replace those of the versioned table at ``table_path``, or
    fill one in a new work folder; ``sources.versions.read_current`` reads it.  A rerun
    with the same inputs gives the same table.
    """
    merged = snap.upsert_profiles(_previous(spark, tables_dir), customer_profile(spark, tables_dir))
    return replace_table(spark, merged, table_path or work_dir(spark, "behavior"))


def snapshot_vs_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, lost and kept subscribers between the previous export and this period."""
    return snap.compare_profiles(_previous(spark, tables_dir), customer_profile(spark, tables_dir))


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber in both the previous export and this period, the change of each category's share."""
    return snap.share_drift(_previous(spark, tables_dir), customer_profile(spark, tables_dir))


def lifetime_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every subscriber over all logs, with the previous export in place of the month whose logs are gone."""
    log = read_log(spark, table_path(tables_dir, "archive_log")).unionByName(log_table(spark, tables_dir))
    try:
        period = log_period(log)
    except EmptyLogError:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    exported = _previous(spark, tables_dir).filter("Contract <> '0'")
    return build_lifetime(records(log), exported, period)


def _typed_sql() -> str:
    num = "(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS {t}) IS NOT NULL)"
    day = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
    conds = [num.format(c=c, t="INTEGER" if c == "recency" else "BIGINT") for c in snap.NUMBER_COLUMNS]
    conds += [day.format(c=c) for c in snap.DATE_COLUMNS]
    conds.append("coalesce(most_watch IN ('TV', 'Movie', 'Relax', 'Child', 'Sport'), false)")
    return f"""SELECT Contract, CAST(TVDuration AS BIGINT) AS TVDuration, CAST(MovieDuration AS BIGINT) AS MovieDuration,
  CAST(RelaxDuration AS BIGINT) AS RelaxDuration, CAST(ChildDuration AS BIGINT) AS ChildDuration,
  CAST(SportDuration AS BIGINT) AS SportDuration, CAST(TotalDuration AS BIGINT) AS TotalDuration,
  CAST(latest_date AS DATE) AS latest_date, CAST(report_date AS DATE) AS report_date,
  CAST(recency AS INTEGER) AS recency, CAST(frequency AS BIGINT) AS frequency, most_watch,
  CASE WHEN taste IS NULL THEN '' ELSE ' ' || taste END AS taste
FROM profile_snapshot WHERE {' AND '.join(conds)}"""


SNAPSHOT_TYPED_LOAD_SQL = _typed_sql()

_PREVIOUS_SQL = f"""SELECT * FROM ({SNAPSHOT_TYPED_LOAD_SQL}) QUALIFY row_number() OVER (PARTITION BY Contract
  ORDER BY TVDuration DESC, MovieDuration DESC, RelaxDuration DESC, ChildDuration DESC, SportDuration DESC,
  TotalDuration DESC, latest_date DESC, report_date DESC, recency DESC, frequency DESC, most_watch DESC, taste DESC) = 1"""

PROFILE_UPSERT_SQL = f"""WITH n AS ({CUSTOMER_PROFILE_SQL}), o AS ({_PREVIOUS_SQL})
SELECT * FROM n UNION ALL SELECT * FROM o WHERE Contract NOT IN (SELECT Contract FROM n)"""

SNAPSHOT_VS_CURRENT_SQL = f"""WITH n AS ({CUSTOMER_PROFILE_SQL}), o AS ({_PREVIOUS_SQL})
SELECT coalesce(n.Contract, o.Contract) AS Contract,
  CASE WHEN n.Contract IS NOT NULL AND o.Contract IS NOT NULL THEN 'kept' WHEN n.Contract IS NOT NULL THEN 'new'
    ELSE 'lost' END AS status,
  o.TotalDuration AS old_total, n.TotalDuration AS new_total, n.TotalDuration - o.TotalDuration AS total_change,
  coalesce(n.Contract IS NOT NULL AND o.Contract IS NOT NULL AND n.most_watch <> o.most_watch, false) AS favourite_changed
FROM n FULL OUTER JOIN o ON n.Contract = o.Contract"""


def _validation_sql() -> str:
    num = "(regexp_full_match({c}, '-?[0-9]+') AND TRY_CAST({c} AS {t}) IS NOT NULL)"
    digits_only = " AND ".join(f"coalesce(regexp_full_match({c}, '-?[0-9]+'), false)" for c in snap.NUMBER_COLUMNS)
    nums_ok = " AND ".join(num.format(c=c, t="INTEGER" if c == "recency" else "BIGINT") for c in snap.NUMBER_COLUMNS)
    day = "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL)"
    dates_ok = " AND ".join(day.format(c=c) for c in snap.DATE_COLUMNS)
    label_ok = "coalesce(most_watch IN ('TV', 'Movie', 'Relax', 'Child', 'Sport'), false)"
    tv, mv, rx, ch, sp = [f"TRY_CAST({c} AS BIGINT)" for c in ("TVDuration", "MovieDuration", "RelaxDuration", "ChildDuration", "SportDuration")]
    expected_label = (
        f"CASE greatest({tv}, {mv}, {rx}, {ch}, {sp}) WHEN {tv} THEN 'TV' WHEN {mv} THEN 'Movie' "
        f"WHEN {rx} THEN 'Relax' WHEN {ch} THEN 'Child' WHEN {sp} THEN 'Sport' END"
    )
    expected_taste = (
        f"concat_ws(' ', CASE WHEN {tv} <> 0 THEN 'TV' END, CASE WHEN {mv} <> 0 THEN 'Movie' END, "
        f"CASE WHEN {rx} <> 0 THEN 'Relax' END, CASE WHEN {ch} <> 0 THEN 'Child' END, CASE WHEN {sp} <> 0 THEN 'Sport' END)"
    )
    return f"""WITH s AS (SELECT *, count(DISTINCT (TVDuration, MovieDuration, RelaxDuration, ChildDuration, SportDuration,
    TotalDuration, latest_date, report_date, recency, frequency, most_watch, taste)) OVER (PARTITION BY Contract) AS dr
  FROM profile_snapshot),
f AS (SELECT * EXCLUDE (dr), list_sort(list_filter([
    CASE WHEN NOT ({digits_only}) THEN 'bad_number' END,
    CASE WHEN NOT ({dates_ok}) THEN 'bad_date' END,
    CASE WHEN NOT {label_ok} THEN 'bad_label' END,
    CASE WHEN ({nums_ok}) AND TRY_CAST(TotalDuration AS BIGINT) <> {tv} + {mv} + {rx} + {ch} + {sp} THEN 'total_mismatch' END,
    CASE WHEN ({nums_ok}) AND {label_ok} AND most_watch <> {expected_label} THEN 'label_mismatch' END,
    CASE WHEN ({nums_ok}) AND coalesce(taste, '') <> {expected_taste} THEN 'taste_mismatch' END,
    CASE WHEN dr >= 2 THEN 'duplicate_contract' END], lambda x: x IS NOT NULL)) AS reasons FROM s)
SELECT * FROM f WHERE len(reasons) > 0"""


SNAPSHOT_VALIDATION_SQL = _validation_sql()

PROFILE_DRIFT_SQL = f"""WITH n AS ({CUSTOMER_PROFILE_SQL}), o AS ({_PREVIOUS_SQL})
SELECT n.Contract,
  CASE WHEN n.TotalDuration > 0 THEN n.TVDuration / n.TotalDuration END
    - CASE WHEN o.TotalDuration > 0 THEN o.TVDuration / o.TotalDuration END AS tv_change,
  CASE WHEN n.TotalDuration > 0 THEN n.MovieDuration / n.TotalDuration END
    - CASE WHEN o.TotalDuration > 0 THEN o.MovieDuration / o.TotalDuration END AS movie_change,
  CASE WHEN n.TotalDuration > 0 THEN n.RelaxDuration / n.TotalDuration END
    - CASE WHEN o.TotalDuration > 0 THEN o.RelaxDuration / o.TotalDuration END AS relax_change,
  CASE WHEN n.TotalDuration > 0 THEN n.ChildDuration / n.TotalDuration END
    - CASE WHEN o.TotalDuration > 0 THEN o.ChildDuration / o.TotalDuration END AS child_change,
  CASE WHEN n.TotalDuration > 0 THEN n.SportDuration / n.TotalDuration END
    - CASE WHEN o.TotalDuration > 0 THEN o.SportDuration / o.TotalDuration END AS sport_change
FROM n JOIN o ON n.Contract = o.Contract"""

_ALL_RECORDS_SQL = RECORDS_SQL.replace("watch_log", "(FROM archive_log UNION ALL BY NAME FROM watch_log)")

LIFETIME_PROFILE_SQL = f"""WITH recs AS ({_ALL_RECORDS_SQL}), parts AS (
  SELECT Contract, CASE Category WHEN 'TV' THEN TotalDuration END AS tv, CASE Category WHEN 'Movie' THEN TotalDuration END AS mv,
    CASE Category WHEN 'Relax' THEN TotalDuration END AS rx, CASE Category WHEN 'Child' THEN TotalDuration END AS ch,
    CASE Category WHEN 'Sport' THEN TotalDuration END AS sp, CASE WHEN Category IS NOT NULL THEN Date END AS latest,
    Date AS seen, 0 AS days, Category IS NOT NULL AS counts FROM recs WHERE Contract IS NOT NULL
  UNION ALL
  SELECT Contract, TVDuration, MovieDuration, RelaxDuration, ChildDuration, SportDuration, latest_date, NULL, frequency, TRUE
  FROM ({_PREVIOUS_SQL})
), t AS (
  SELECT Contract, CAST(coalesce(sum(tv), 0) AS BIGINT) AS tv, CAST(coalesce(sum(mv), 0) AS BIGINT) AS mv,
    CAST(coalesce(sum(rx), 0) AS BIGINT) AS rx, CAST(coalesce(sum(ch), 0) AS BIGINT) AS ch,
    CAST(coalesce(sum(sp), 0) AS BIGINT) AS sp, max(latest) AS latest_date,
    CAST(count(DISTINCT seen) + sum(days) AS BIGINT) AS frequency
  FROM parts WHERE Contract <> '0' GROUP BY Contract HAVING bool_or(counts)
), rp AS (SELECT CAST(max(Date) + 1 AS DATE) AS report_date FROM recs)
SELECT Contract, tv AS TVDuration, mv AS MovieDuration, rx AS RelaxDuration, ch AS ChildDuration, sp AS SportDuration,
  tv + mv + rx + ch + sp AS TotalDuration, latest_date, report_date,
  CAST(report_date - latest_date AS INTEGER) AS recency, frequency,
  CASE greatest(tv, mv, rx, ch, sp) WHEN tv THEN 'TV' WHEN mv THEN 'Movie'
       WHEN rx THEN 'Relax' WHEN ch THEN 'Child' WHEN sp THEN 'Sport' END AS most_watch,
  if(tv <> 0, ' TV', '') || if(mv <> 0, ' Movie', '') || if(rx <> 0, ' Relax', '')
    || if(ch <> 0, ' Child', '') || if(sp <> 0, ' Sport', '') AS taste
FROM t, rp"""
