-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at) FROM (
SELECT record_id, source, source_record_id,
  CASE WHEN email IS NOT NULL THEN '**********' END AS email,
  CASE WHEN first_name IS NOT NULL THEN '**********' END AS first_name,
  CASE WHEN last_name IS NOT NULL THEN '**********' END AS last_name,
  job_title, country,
  CASE WHEN ip_address IS NOT NULL THEN '**********' END AS ip_address,
  CASE WHEN account_id IS NOT NULL THEN 0 END AS account_id,
  is_opted_in, CAST(NULL AS TIMESTAMPTZ) AS updated_at
FROM contacts
)
