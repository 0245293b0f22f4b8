WITH d AS (
  SELECT employee_id, effective_date, hire_date, termination_date, employment_status, manager_id, department, division,
         job_title, job_grade, country, pay_amount, pay_currency, change_reason, MIN(record_id) AS record_id
  FROM staff_history GROUP BY ALL
), r AS (SELECT *, lower(trim(department)) AS dk FROM d),
hires AS (SELECT employee_id, effective_date AS s, record_id AS hr FROM r WHERE change_reason IN ('Hire', 'Rehire')),
spells AS (
  SELECT h.employee_id, h.s, MIN(t.effective_date) AS e
  FROM hires h LEFT JOIN r t ON t.employee_id = h.employee_id AND t.change_reason = 'Termination'
    AND (t.effective_date > h.s OR (t.effective_date = h.s AND t.record_id > h.hr))
  GROUP BY h.employee_id, h.s, h.hr
), months AS (SELECT g::DATE AS m FROM generate_series(DATE '2022-02-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(g)),
pts AS (
  SELECT DISTINCT 'end' AS kind, s.employee_id, m.m AS month, last_day(m.m) AS day
  FROM spells s JOIN months m ON s.s <= last_day(m.m) AND (s.e IS NULL OR s.e >= last_day(m.m))
  UNION ALL
  SELECT 'hire', employee_id, date_trunc('month', s)::DATE, s FROM spells WHERE s BETWEEN DATE '2022-02-01' AND DATE '2024-01-31'
  UNION ALL
  SELECT 'sep', employee_id, date_trunc('month', e)::DATE, e FROM spells WHERE e BETWEEN DATE '2022-02-01' AND DATE '2024-01-31'
), attrs AS (
  SELECT p.*,
    (SELECT arg_max(x.dk, (x.effective_date, x.record_id)) FROM r x
      WHERE x.employee_id = p.employee_id AND x.effective_date <= p.day) AS department,
    (SELECT arg_max(x.country, (x.effective_date, x.record_id)) FROM r x
      WHERE x.employee_id = p.employee_id AND x.effective_date <= last_day(p.month)) AS country
  FROM pts p
), g AS (
  SELECT month, department, country,
    COUNT(DISTINCT employee_id) FILTER (WHERE kind = 'end') AS end_headcount,
    COUNT(*) FILTER (WHERE kind = 'hire') AS hires,
    COUNT(*) FILTER (WHERE kind = 'sep') AS separations
  FROM attrs GROUP BY 1, 2, 3
), m AS (
  SELECT month, department, CASE WHEN end_headcount < 5 THEN 'Other' ELSE country END AS country,
    SUM(end_headcount) AS end_headcount, SUM(hires) AS hires, SUM(separations) AS separations
  FROM g GROUP BY 1, 2, 3
)
SELECT month, department, country,
  CASE WHEN end_headcount >= 4 THEN end_headcount END AS end_headcount,
  CASE WHEN hires >= 4 THEN hires END AS hires,
  CASE WHEN separations >= 4 THEN separations END AS separations
FROM m
