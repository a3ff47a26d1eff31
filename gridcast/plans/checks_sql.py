"""DuckDB SQL statements of what the deterministic jobs return.

Each constant is one self-contained statement over the landed tables
registered as views under their own names (``uploads``, ``reading_lines``,
``meters``, ``buildings``, ``sites``).  The test suite runs them next to the
Spark jobs and compares results; they are a specification, not an engine.
"""

from __future__ import annotations

# Shared steps: file validation, distinct parsed lines, the clean series.
_VALID = r"""
valid AS (
  SELECT upload_id, meter_id, received_at, len(header) AS n_fields,
         CASE WHEN NOT (contains(file_name, '.')
                        AND lower(regexp_extract(file_name, '\.([^.]*)$', 1)) = 'csv') THEN 'bad_extension'
              WHEN coalesce(list_position(names, 'DATE'), 0) = 0 THEN 'missing_date'
              WHEN coalesce(list_position(names, 'KWH'), 0) = 0 THEN 'missing_kwh' END AS reason,
         coalesce(list_position(names, 'DATE'), 0) AS dpos,
         coalesce(list_position(names, 'KWH'), 0) AS vpos
  FROM (SELECT *, list_transform(header, lambda h: upper(regexp_replace(h, '^\s+|\s+$', '', 'g'))) AS names
        FROM uploads)
)"""

_PARSED = _VALID + r""",
dl AS (SELECT DISTINCT upload_id, line_no, f1, f2, f3, f4 FROM reading_lines),
raw AS (
  SELECT dl.upload_id, dl.line_no, v.meter_id, v.received_at,
         CASE v.dpos WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 END AS date_text,
         CASE v.vpos WHEN 1 THEN f1 WHEN 2 THEN f2 WHEN 3 THEN f3 WHEN 4 THEN f4 END AS value_text,
         (   (v.n_fields >= 1 AND v.dpos <> 1 AND v.vpos <> 1 AND f1 IS NULL)
          OR (v.n_fields >= 2 AND v.dpos <> 2 AND v.vpos <> 2 AND f2 IS NULL)
          OR (v.n_fields >= 3 AND v.dpos <> 3 AND v.vpos <> 3 AND f3 IS NULL)
          OR (v.n_fields >= 4 AND v.dpos <> 4 AND v.vpos <> 4 AND f4 IS NULL)) AS has_null_extra
  FROM dl JOIN valid v USING (upload_id)
  WHERE v.reason IS NULL
),
trimmed AS (
  SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS dt,
            regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS vt
  FROM raw
),
parsed AS (
  SELECT upload_id, line_no, meter_id, received_at, date_text, value_text, has_null_extra,
         CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
              THEN TRY_CAST(CASE length(dt) WHEN 10 THEN dt || ' 00:00:00'
                                            WHEN 16 THEN replace(dt, 'T', ' ') || ':00'
                                            ELSE replace(dt, 'T', ' ') END AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(vt, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(vt AS DOUBLE))
              THEN TRY_CAST(vt AS DOUBLE) END AS value
  FROM trimmed
)"""

_CLEAN = _PARSED + r""",
dated AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
fill AS (
  SELECT *, value IS NULL AS filled,
         coalesce(value,
                  last_value(value IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY received_at, upload_id, line_no
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  first_value(value IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY received_at, upload_id, line_no
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS fv
  FROM dated
),
clean AS (
  SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts, received_at, upload_id, line_no) AS pos,
         ts, fv AS value, filled, upload_id, line_no, has_null_extra
  FROM fill WHERE fv IS NOT NULL
),
sizes AS (SELECT meter_id, count(*) AS clean_rows FROM clean GROUP BY meter_id),
gated AS (SELECT c.* FROM clean c JOIN sizes s USING (meter_id) WHERE s.clean_rows >= 30)"""

UPLOAD_VALIDATION_SQL = "WITH " + _VALID + r"""
SELECT upload_id, meter_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN dpos END::INTEGER AS date_field,
       CASE WHEN reason IS NULL THEN vpos END::INTEGER AS value_field,
       n_fields::INTEGER AS n_fields
FROM valid"""

PARSED_LINES_SQL = "WITH " + _PARSED + """
SELECT upload_id, line_no, meter_id, ts, value, has_null_extra FROM parsed"""

CLEAN_SERIES_SQL = "WITH " + _CLEAN + """
SELECT meter_id, pos, ts, value, filled, upload_id, line_no FROM clean"""

_FEATURES = _CLEAN + r""",
cal AS (
  SELECT *, dayofyear(ts)::INTEGER AS day_of_year, (isodow(ts) - 1)::INTEGER AS day_of_week,
         month(ts)::INTEGER AS month, weekofyear(ts)::INTEGER AS week_of_year,
         lag(value) OVER (PARTITION BY meter_id ORDER BY pos) AS lag_1,
         CASE WHEN pos > 7 THEN avg(value) OVER (PARTITION BY meter_id ORDER BY pos
                                                ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS rolling_7
  FROM clean
),
feat AS (
  SELECT c.*, row_number() OVER (PARTITION BY meter_id ORDER BY pos) AS fpos
  FROM cal c JOIN sizes s USING (meter_id)
  WHERE s.clean_rows >= 30 AND c.pos > 7 AND NOT c.has_null_extra
),
fsizes AS (
  SELECT meter_id, count(*) AS feature_rows,
         floor(count(*)::DOUBLE * 0.7::DOUBLE)::BIGINT AS train_rows
  FROM feat GROUP BY meter_id
),
split AS (
  SELECT f.*, f.fpos <= z.train_rows AS is_train, z.feature_rows - z.train_rows AS test_rows
  FROM feat f JOIN fsizes z USING (meter_id)
),
ok AS (SELECT meter_id FROM fsizes WHERE feature_rows - train_rows >= 2)"""

CALENDAR_FEATURES_SQL = "WITH " + _FEATURES + """
SELECT meter_id, pos, day_of_year, day_of_week, month, week_of_year FROM cal"""

LAG_FEATURES_SQL = "WITH " + _FEATURES + """
SELECT meter_id, pos, lag_1, rolling_7 FROM cal"""

FEATURE_TABLE_SQL = "WITH " + _FEATURES + """
SELECT meter_id, fpos, pos, ts, value, day_of_year, day_of_week, month, week_of_year, lag_1, rolling_7 FROM feat"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + _FEATURES + """
SELECT meter_id, fpos, is_train FROM split"""

SPLIT_SUMMARY_SQL = "WITH " + _FEATURES + """,
sides AS (SELECT meter_id, side FROM fsizes, (VALUES ('train'), ('test')) t(side))
SELECT s.meter_id, s.side, count(x.fpos) AS rows,
       min(x.ts)::DATE AS first_date, max(x.ts)::DATE AS last_date
FROM sides s LEFT JOIN split x
  ON x.meter_id = s.meter_id AND (CASE WHEN x.is_train THEN 'train' ELSE 'test' END) = s.side
GROUP BY s.meter_id, s.side"""

SERIES_STATUS_SQL = "WITH " + _FEATURES + """
SELECT m.meter_id, coalesce(s.clean_rows, 0) AS clean_rows,
       CASE WHEN coalesce(s.clean_rows, 0) >= 30 THEN coalesce(z.feature_rows, 0) ELSE 0 END AS feature_rows,
       CASE WHEN coalesce(s.clean_rows, 0) >= 30 THEN coalesce(z.feature_rows - z.train_rows, 0) ELSE 0 END AS test_rows,
       CASE WHEN coalesce(s.clean_rows, 0) = 0 THEN 'no_data'
            WHEN s.clean_rows < 30 THEN 'too_small'
            WHEN coalesce(z.feature_rows - z.train_rows, 0) < 2 THEN 'no_holdout'
            ELSE 'ok' END AS status
FROM meters m LEFT JOIN sizes s USING (meter_id) LEFT JOIN fsizes z USING (meter_id)"""

CLEANING_AUDIT_SQL = "WITH " + _FEATURES + """
SELECT p.meter_id, count(*) AS raw_lines, count(*) FILTER (WHERE ts IS NULL) AS bad_dates,
       count(*) FILTER (WHERE ts IS NOT NULL AND value IS NULL) AS missing_values,
       coalesce(any_value(s.clean_rows), 0) AS clean_rows, coalesce(any_value(z.feature_rows), 0) AS feature_rows
FROM parsed p LEFT JOIN sizes s USING (meter_id) LEFT JOIN fsizes z USING (meter_id)
GROUP BY p.meter_id"""

DATASET_PROFILE_SQL = "WITH " + _CLEAN + """
SELECT meter_id, count(*) AS rows, min(ts)::DATE AS first_date, max(ts)::DATE AS last_date,
       round_even(avg(value), 2) AS mean_kwh, round_even(min(value), 2) AS min_kwh, round_even(max(value), 2) AS max_kwh
FROM gated GROUP BY meter_id"""

DUPLICATE_DATES_SQL = "WITH " + _CLEAN + """
SELECT meter_id, ts::DATE AS reading_date, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       count(DISTINCT upload_id) AS n_uploads
FROM clean GROUP BY meter_id, ts::DATE HAVING count(*) >= 2"""

REPORTING_GAPS_SQL = "WITH " + _CLEAN + """,
days AS (SELECT DISTINCT meter_id, ts::DATE AS d FROM clean),
prev AS (SELECT meter_id, d, lag(d) OVER (PARTITION BY meter_id ORDER BY d) AS p FROM days)
SELECT meter_id, p + 1 AS gap_start, d - 1 AS gap_end, (d - p - 1)::INTEGER AS missing_days
FROM prev WHERE d - p > 1"""

REJECTED_LINES_SQL = "WITH " + _PARSED + """,
has_value AS (SELECT DISTINCT meter_id FROM parsed WHERE ts IS NOT NULL AND value IS NOT NULL)
SELECT upload_id, line_no, meter_id, date_text, value_text, 'bad_date' AS reason FROM parsed WHERE ts IS NULL
UNION ALL
SELECT upload_id, line_no, meter_id, date_text, value_text, 'no_reading' FROM parsed
WHERE ts IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM has_value)"""

LATE_UPLOADS_SQL = "WITH " + _PARSED + """,
g AS (SELECT upload_id, meter_id, received_at, max(ts)::DATE AS last_date
      FROM parsed WHERE ts IS NOT NULL GROUP BY upload_id, meter_id, received_at)
SELECT upload_id, meter_id, last_date, received_at,
       ((timezone('UTC', received_at))::DATE - last_date)::INTEGER AS delay_days
FROM g WHERE (timezone('UTC', received_at))::DATE - last_date > 30"""

_HISTORY = _PARSED + """,
hist AS (
  SELECT meter_id, ts::DATE AS reading_date,
         arg_max(value, (received_at, upload_id, line_no)) AS value,
         arg_max(upload_id, (received_at, upload_id, line_no)) AS upload_id,
         arg_max(line_no, (received_at, upload_id, line_no)) AS line_no
  FROM parsed WHERE ts IS NOT NULL AND value IS NOT NULL
  GROUP BY meter_id, ts::DATE
),
msite AS (
  SELECT m.meter_id, m.building_id, s.site_code
  FROM meters m JOIN buildings b USING (building_id) JOIN sites s USING (site_id)
),
hs AS (SELECT h.*, m.building_id, m.site_code FROM hist h JOIN msite m USING (meter_id)),
sdl AS (SELECT site_code, reading_date, sum(value) AS kwh, count(*) AS meters FROM hs GROUP BY site_code, reading_date)"""

METER_HISTORY_MERGE_SQL = "WITH " + _HISTORY + """
SELECT meter_id, reading_date, value, upload_id, line_no FROM hist"""

SITE_DAILY_LOAD_SQL = "WITH " + _HISTORY + """
SELECT site_code, reading_date, kwh, meters FROM sdl"""

LOAD_ROLLUP_SQL = "WITH " + _HISTORY + """
SELECT 'building' AS level, site_code, building_id, date_trunc('month', reading_date)::DATE AS month,
       sum(value) AS kwh, count(*) AS meter_days FROM hs GROUP BY ALL
UNION ALL
SELECT 'site', site_code, NULL, date_trunc('month', reading_date)::DATE, sum(value), count(*) FROM hs GROUP BY ALL
UNION ALL
SELECT 'all', NULL, NULL, date_trunc('month', reading_date)::DATE, sum(value), count(*) FROM hs GROUP BY ALL"""

SITE_DAILY_ANOMALIES_SQL = "WITH " + _HISTORY + """,
b AS (SELECT site_code, avg(kwh) AS mean, stddev_samp(kwh) AS sd FROM sdl GROUP BY site_code HAVING count(*) >= 30)
SELECT s.site_code, s.reading_date AS date, s.kwh,
       CASE WHEN s.kwh > b.mean + 2 * b.sd THEN 'HIGH' ELSE 'LOW' END AS type, s.kwh - b.mean AS deviation
FROM sdl s JOIN b USING (site_code)
WHERE s.kwh > b.mean + 2 * b.sd OR s.kwh < b.mean - 2 * b.sd"""

_ANOMALY = _FEATURES + """,
bounds AS (
  SELECT meter_id, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
         avg(value) + 2 * stddev_samp(value) AS upper, avg(value) - 2 * stddev_samp(value) AS lower
  FROM gated GROUP BY meter_id
),
flags AS (
  SELECT g.meter_id, g.pos, g.ts::DATE AS date, g.value, b.mean, b.upper, b.lower,
         (g.value > b.upper OR g.value < b.lower) AS is_anomaly,
         CASE WHEN g.value > b.upper THEN 'HIGH' WHEN g.value < b.lower THEN 'LOW' END AS type,
         g.value - b.mean AS deviation
  FROM gated g JOIN bounds b USING (meter_id)
)"""

ANOMALY_BOUNDS_SQL = "WITH " + _ANOMALY + """
SELECT meter_id, n, mean, sd, upper, lower FROM bounds"""

ANOMALIES_SQL = "WITH " + _ANOMALY + """
SELECT meter_id, pos, date, value, type, deviation FROM flags WHERE is_anomaly"""

ANOMALY_OVERLAY_SQL = "WITH " + _ANOMALY + """
SELECT meter_id, pos, date, value, mean, upper, lower, is_anomaly FROM flags"""

FEATURE_ANOMALIES_SQL = "WITH " + _ANOMALY + """,
fb AS (SELECT meter_id, avg(value) AS mean, stddev_samp(value) AS sd FROM feat GROUP BY meter_id HAVING count(*) >= 2)
SELECT f.meter_id, f.fpos, f.ts::DATE AS date, f.value,
       CASE WHEN f.value > fb.mean + 2 * fb.sd THEN 'HIGH' ELSE 'LOW' END AS type, f.value - fb.mean AS deviation
FROM feat f JOIN fb USING (meter_id)
WHERE f.value > fb.mean + 2 * fb.sd OR f.value < fb.mean - 2 * fb.sd"""

TOP_ANOMALOUS_METERS_SQL = "WITH " + _ANOMALY + """,
msite AS (SELECT m.meter_id, s.site_code FROM meters m JOIN buildings b USING (building_id) JOIN sites s USING (site_id)),
c AS (SELECT meter_id, count(*) AS anomalies, count(*) FILTER (WHERE type = 'HIGH') AS high,
             count(*) FILTER (WHERE type = 'LOW') AS low FROM flags WHERE is_anomaly GROUP BY meter_id)
SELECT (row_number() OVER (ORDER BY anomalies DESC, meter_id))::INTEGER AS rank, c.meter_id, m.site_code, anomalies, high, low
FROM c LEFT JOIN msite m USING (meter_id)
ORDER BY anomalies DESC, meter_id LIMIT 20"""

FUTURE_CALENDAR_SQL = "WITH " + _FEATURES + """,
last AS (SELECT meter_id, max(ts)::DATE AS d FROM split WHERE meter_id IN (SELECT meter_id FROM ok) GROUP BY meter_id),
steps AS (SELECT meter_id, s::INTEGER AS step, (d + s::INTEGER) AS date FROM last, range(1, 8) t(s))
SELECT meter_id, step, date, dayofyear(date)::INTEGER AS day_of_year, (isodow(date) - 1)::INTEGER AS day_of_week,
       month(date)::INTEGER AS month, weekofyear(date)::INTEGER AS week_of_year
FROM steps"""
