WITH d AS (
  SELECT employee_id, effective_date, hire_date, termination_date, employment_status, manager_id, department, division,
         job_title, job_grade, country, pay_amount, pay_currency, change_reason, MIN(record_id) AS record_id
  FROM staff_history GROUP BY ALL
), w AS (
  SELECT *, LAG(pay_amount) OVER x AS prev_pay, LAG(pay_currency) OVER x AS prev_cur
  FROM d WINDOW x AS (PARTITION BY employee_id ORDER BY effective_date, record_id)
), p AS (
  SELECT *, CASE WHEN prev_cur = pay_currency THEN prev_pay END AS previous_pay FROM w WHERE change_reason = 'Promotion'
)
SELECT employee_id, effective_date, division, CAST(previous_pay AS DECIMAL(18,2)) AS previous_pay,
  pay_amount AS new_pay, CAST(pay_amount - previous_pay AS DECIMAL(18,2)) AS pay_increase,
  CASE WHEN previous_pay IS NOT NULL AND previous_pay <> 0 THEN round((pay_amount - previous_pay) / previous_pay, 4) END AS pay_increase_pct
FROM p
