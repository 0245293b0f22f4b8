WITH latest AS (
  SELECT DISTINCT * FROM deal_snapshots
  QUALIFY ROW_NUMBER() OVER (PARTITION BY opportunity_id ORDER BY snapshot_date DESC, stage_name, net_arr) = 1
), won AS (SELECT opportunity_id, net_arr FROM latest WHERE stage_name = 'Closed Won' AND net_arr IS NOT NULL),
t AS (
  SELECT *,
    CASE WHEN length(opportunity_id) = 15 THEN opportunity_id || array_to_string(list_transform([0, 1, 2], lambda c:
      substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ012345', CAST(list_sum(list_transform([0, 1, 2, 3, 4], lambda i:
        CASE WHEN regexp_full_match(substr(opportunity_id, c * 5 + i + 1, 1), '[A-Z]') THEN (1 << i) ELSE 0 END)) AS BIGINT) + 1, 1)), '')
    ELSE opportunity_id END AS opp18
  FROM touchpoints WHERE opportunity_id IS NOT NULL
), j AS (
  SELECT t.*, w.net_arr, COUNT(*) OVER (PARTITION BY t.opp18) AS touches
  FROM t JOIN won w ON w.opportunity_id = t.opp18
)
SELECT touchpoint_id, opp18 AS opportunity_id, channel, net_arr, touches,
  CAST(round(net_arr / touches, 2) AS DECIMAL(18,2)) AS linear_arr,
  CAST(round(CAST(net_arr AS DOUBLE) * first_weight / 100, 2) AS DECIMAL(18,2)) AS first_touch_arr,
  CAST(round(CAST(net_arr AS DOUBLE) * u_weight / 100, 2) AS DECIMAL(18,2)) AS u_shape_arr,
  CAST(round(CAST(net_arr AS DOUBLE) * w_weight / 100, 2) AS DECIMAL(18,2)) AS w_shape_arr,
  CAST(round(CAST(net_arr AS DOUBLE) * full_weight / 100, 2) AS DECIMAL(18,2)) AS full_path_arr,
  CAST(round(CAST(net_arr AS DOUBLE) * custom_weight / 100, 2) AS DECIMAL(18,2)) AS custom_arr
FROM j
