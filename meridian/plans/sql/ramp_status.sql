WITH st AS (
  SELECT DISTINCT employee_id, effective_date AS spell_start FROM staff_history
  WHERE division = 'Sales' AND change_reason IN ('Hire', 'Rehire')
), sp AS (
  SELECT st.employee_id, st.spell_start, MIN(t.effective_date) AS term
  FROM st LEFT JOIN staff_history t ON t.employee_id = st.employee_id AND t.change_reason = 'Termination' AND t.effective_date >= st.spell_start
  GROUP BY 1, 2
), days AS (
  SELECT sp.employee_id, sp.spell_start, g::DATE AS day,
    CASE WHEN day(sp.spell_start) < 14 THEN last_day(sp.spell_start + INTERVAL 2 MONTH) ELSE last_day(sp.spell_start + INTERVAL 3 MONTH) END AS ramp_end
  FROM sp, LATERAL generate_series(greatest(sp.spell_start, DATE '2022-02-01'),
        least(COALESCE(sp.term - INTERVAL 1 DAY, DATE '2024-01-31'), DATE '2024-01-31'), INTERVAL 1 DAY) t(g)
)
SELECT employee_id, day, CASE WHEN day <= ramp_end THEN 'Ramping' ELSE 'Active' END AS status, spell_start
FROM days QUALIFY ROW_NUMBER() OVER (PARTITION BY employee_id, day ORDER BY spell_start DESC) = 1
