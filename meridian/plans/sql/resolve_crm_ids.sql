WITH ids AS (
  SELECT DISTINCT raw_id FROM (
    SELECT opportunity_id AS raw_id FROM touchpoints UNION ALL SELECT crm_account_id FROM accounts
  ) WHERE raw_id IS NOT NULL
), bits AS (
  SELECT raw_id,
    list_transform([0, 1, 2], lambda c: list_sum(list_transform([0, 1, 2, 3, 4], lambda i:
      CASE WHEN regexp_full_match(substr(raw_id, c * 5 + i + 1, 1), '[A-Z]') THEN (1 << i) ELSE 0 END))) AS masks
  FROM ids
)
SELECT raw_id,
  CASE WHEN length(raw_id) = 15 THEN raw_id || array_to_string(list_transform(masks, lambda m: substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ012345', CAST(m AS BIGINT) + 1, 1)), '')
       ELSE raw_id END AS id18,
  CASE substr(raw_id, 1, 3) WHEN '006' THEN 'opportunity' WHEN '001' THEN 'account' ELSE 'other' END AS object_type,
  length(raw_id) IN (15, 18) AS is_valid
FROM bits
