WITH cohort AS (
  SELECT user_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS cohort_month FROM users
  WHERE user_state IS DISTINCT FROM 'blocked'
), active AS (
  SELECT DISTINCT user_id, date_trunc('month', event_created_at)::DATE AS active_month FROM {unify_events}
), sizes AS (SELECT cohort_month, COUNT(*) AS cohort_users FROM cohort GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INTEGER) AS period, any_value(cohort_users) AS cohort_users,
       COUNT(*) AS active_users, COUNT(*) / any_value(cohort_users) AS retention
FROM active JOIN cohort USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
