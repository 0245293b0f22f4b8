WITH RECURSIVE p AS (
  SELECT p.ping_id, p.instance_id, p.host_id, p.edition, c.is_pre_release, c.major_version, c.minor_version,
         CASE WHEN json_valid(stats_payload) THEN stats_payload::JSON END AS j
  FROM pings p JOIN {conform_pings} c USING (ping_id)
  WHERE c.major_version IS NOT NULL AND c.minor_version IS NOT NULL
), walk(ping_id, path, j) AS (
  SELECT ping_id, k, json_extract(j, '$."' || k || '"') FROM (SELECT ping_id, j, unnest(json_keys(j)) AS k FROM p WHERE json_type(j) = 'OBJECT')
  UNION ALL
  SELECT ping_id, path || '.' || k, json_extract(j, '$."' || k || '"')
  FROM (SELECT ping_id, path, j, unnest(json_keys(j)) AS k FROM walk WHERE json_type(j) = 'OBJECT')
), r AS (
  SELECT DISTINCT path AS metric_path, edition, is_pre_release, major_version, minor_version, instance_id, host_id
  FROM walk JOIN p USING (ping_id) WHERE json_type(walk.j) NOT IN ('OBJECT', 'NULL')
), v AS (SELECT metric_path, edition, is_pre_release, major_version, minor_version, COUNT(*) AS installations FROM r GROUP BY ALL)
SELECT v.*, (
    SELECT COUNT(DISTINCT (instance_id, host_id)) FROM r
    WHERE r.metric_path = v.metric_path AND r.edition = v.edition AND r.is_pre_release = v.is_pre_release
      AND (r.major_version, r.minor_version) <= (v.major_version, v.minor_version)
  ) AS installations_to_date,
  first_value(major_version || '.' || minor_version) OVER w AS first_version, last_value(major_version || '.' || minor_version) OVER w AS last_version
FROM v
WINDOW w AS (PARTITION BY metric_path, edition, is_pre_release ORDER BY major_version, minor_version ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
