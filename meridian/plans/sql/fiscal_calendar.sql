WITH span AS (
  SELECT MIN(day) AS lo, MAX(day) AS hi FROM (
    SELECT effective_start_date AS day FROM charges
    UNION ALL SELECT CAST(derived_tstamp AT TIME ZONE 'UTC' AS DATE) FROM raw_events
  ) WHERE day IS NOT NULL
), d AS (SELECT g::DATE AS date_day FROM span, LATERAL generate_series(lo, hi, INTERVAL 1 DAY) t(g)),
f AS (
  SELECT date_day,
    year(date_day) + CASE WHEN month(date_day) >= 2 THEN 1 ELSE 0 END AS fy,
    (((month(date_day) - 2 + 12) % 12) // 3) + 1 AS fq,
    CAST(date_trunc('month', date_day) - to_months(((month(date_day) - 2 + 12) % 12) % 3) AS DATE) AS qs
  FROM d
)
SELECT date_day, dayofweek(date_day) AS day_of_week, CAST(date_day - CAST(dayofweek(date_day) AS INTEGER) AS DATE) AS first_day_of_week,
  date_trunc('month', date_day)::DATE AS first_day_of_month, last_day(date_day) AS last_day_of_month,
  date_day = last_day(date_day) AS is_month_end, fy AS fiscal_year, fq AS fiscal_quarter,
  'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '-Q' || CAST(fq AS VARCHAR) AS fiscal_quarter_name,
  qs AS first_day_of_fiscal_quarter, CAST(qs + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS last_day_of_fiscal_quarter,
  (date_day - qs) + 1 AS day_of_fiscal_quarter,
  CAST(qs + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) - date_day AS days_left_in_fiscal_quarter,
  90 - (CAST(qs + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) - date_day) AS normalised_quarter_day,
  CAST(last_day(date_day - INTERVAL 1 MONTH) + INTERVAL 8 DAY AS DATE) AS prior_month_snapshot_date
FROM f
