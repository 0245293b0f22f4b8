-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (recorded_at AT TIME ZONE 'UTC' AS recorded_at) FROM (
WITH p AS (SELECT *, CASE WHEN json_valid(stats_payload) THEN stats_payload END AS j FROM pings)
SELECT ping_id, instance_id, version,
  CASE WHEN regexp_full_match(split_part(version, '.', 1), '[0-9]+') THEN TRY_CAST(split_part(version, '.', 1) AS INTEGER) END AS major_version,
  CASE WHEN regexp_full_match(split_part(version, '.', 2), '[0-9]+') THEN TRY_CAST(split_part(version, '.', 2) AS INTEGER) END AS minor_version,
  contains(version, '-pre') AS is_pre_release,
  CASE WHEN json_type(j, '$.counts.issues') IN ('BIGINT', 'UBIGINT') AND json_extract(j, '$.counts.issues')::BIGINT >= 0 THEN json_extract(j, '$.counts.issues')::BIGINT END AS issues_count,
  CASE WHEN json_type(j, '$.counts.merge_requests') IN ('BIGINT', 'UBIGINT') AND json_extract(j, '$.counts.merge_requests')::BIGINT >= 0 THEN json_extract(j, '$.counts.merge_requests')::BIGINT END AS merge_requests_count,
  CASE WHEN json_type(j, '$.counts.ci_pipelines') IN ('BIGINT', 'UBIGINT') AND json_extract(j, '$.counts.ci_pipelines')::BIGINT >= 0 THEN json_extract(j, '$.counts.ci_pipelines')::BIGINT END AS ci_pipelines_count,
  CASE WHEN json_type(j, '$.settings.ldap_enabled') = 'BOOLEAN' THEN json_extract(j, '$.settings.ldap_enabled')::BOOLEAN END AS ldap_enabled,
  recorded_at
FROM p
)
