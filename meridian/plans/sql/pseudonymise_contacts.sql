-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at) FROM (
SELECT record_id, source,
  sha256(trim(lower(email || 'salt-e'))) AS email_hash,
  sha256(trim(lower(first_name || 'salt-n'))) AS first_name_hash,
  sha256(trim(lower(last_name || 'salt-n'))) AS last_name_hash,
  sha256(trim(lower(ip_address || 'salt-i'))) AS ip_address_hash,
  account_id, is_opted_in, updated_at
FROM contacts
)
