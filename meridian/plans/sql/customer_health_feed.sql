WITH p AS (
  SELECT *, date_trunc('month', recorded_at AT TIME ZONE 'UTC')::DATE AS report_month, CASE WHEN json_valid(stats_payload) THEN stats_payload END AS j
  FROM pings WHERE subscription_name IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY subscription_name, instance_id, host_id, report_month ORDER BY recorded_at DESC, ping_id DESC) = 1
), v AS (
  SELECT *, TRY_CAST(j ->> '$.usage_activity_by_stage_monthly.plan.issues_created' AS BIGINT) AS a,
         TRY_CAST(j ->> '$.usage_activity_by_stage_monthly.create.merge_requests_authored' AS BIGINT) AS b,
         TRY_CAST(j ->> '$.usage_activity_by_stage_monthly.verify.ci_pipelines_run' AS BIGINT) AS c
  FROM p
), arr AS (SELECT subscription_name, mrr_month AS report_month, SUM(arr) AS arr FROM {arr_mart} GROUP BY ALL)
SELECT report_month, subscription_name, instance_id, host_id, ping_id, active_user_count, license_user_count,
       CASE WHEN COALESCE(license_user_count, 0) = 0 THEN 0 ELSE round(active_user_count / license_user_count, 4) END AS license_utilisation,
       CASE WHEN a >= 0 THEN a END AS issues_created, CASE WHEN b >= 0 THEN b END AS merge_requests_authored, CASE WHEN c >= 0 THEN c END AS ci_pipelines_run,
       CAST(COALESCE(arr, 0) AS DECIMAL(18,2)) AS subscription_arr
FROM v LEFT JOIN arr USING (subscription_name, report_month)
