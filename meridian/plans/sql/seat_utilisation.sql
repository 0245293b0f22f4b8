WITH l AS (
  SELECT subscription_name, date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS report_month,
         arg_max(ping_id, (recorded_at, ping_id)) AS ping_id FROM pings WHERE subscription_name IS NOT NULL GROUP BY 1, 2
)
SELECT l.subscription_name, l.report_month, l.ping_id, p.active_user_count, p.license_user_count,
  CASE WHEN p.active_user_count IS NULL THEN NULL
       WHEN p.license_user_count IS NULL OR p.license_user_count = 0 THEN 0.0
       ELSE round(p.active_user_count / p.license_user_count, 4) END AS utilisation
FROM l JOIN pings p USING (ping_id)
