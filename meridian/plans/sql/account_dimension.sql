-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM (
SELECT md5(CAST(account_id AS VARCHAR)) AS dim_account_sk, account_id, trim(account_name) AS account_name,
  CASE WHEN sales_segment IS NULL OR trim(sales_segment) = '' THEN 'Missing'
       WHEN lower(replace(trim(sales_segment), '-', ' ')) = 'smb' THEN 'SMB'
       WHEN lower(replace(trim(sales_segment), '-', ' ')) = 'mid market' THEN 'Mid-Market'
       WHEN lower(replace(trim(sales_segment), '-', ' ')) = 'large' THEN 'Large'
       WHEN lower(replace(trim(sales_segment), '-', ' ')) = 'pubsec' THEN 'PubSec'
       ELSE trim(sales_segment) END AS sales_segment,
  is_deleted, created_at
FROM accounts
UNION ALL
SELECT md5('-1'), -1, 'Missing', 'Missing', NULL, NULL
)
