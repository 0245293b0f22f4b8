SELECT 'not_null_accounts_account_id' AS rule_name, 'accounts' AS table_name, CAST(NULL AS VARCHAR) AS offending_value, COUNT(*) AS occurrences
FROM accounts WHERE account_id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'unique_accounts_account_id', 'accounts', CAST(account_id AS VARCHAR), COUNT(*)
FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'unique_charges_subscription_id_subscription_version_charge_number', 'charges',
  concat_ws('|', COALESCE(CAST(subscription_id AS VARCHAR), ''), COALESCE(CAST(subscription_version AS VARCHAR), ''), COALESCE(charge_number, '')),
  COUNT(*)
FROM charges WHERE subscription_id IS NOT NULL OR subscription_version IS NOT NULL OR charge_number IS NOT NULL
GROUP BY subscription_id, subscription_version, charge_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'accepted_values_charges_subscription_status', 'charges', subscription_status, COUNT(*)
FROM charges WHERE subscription_status IS NOT NULL AND subscription_status NOT IN ('Active', 'Cancelled', 'Expired', 'Draft')
GROUP BY subscription_status
UNION ALL
SELECT 'relationships_charges_account_id', 'charges', CAST(account_id AS VARCHAR), COUNT(*)
FROM charges WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
GROUP BY account_id
UNION ALL
SELECT 'accepted_values_tickets_priority', 'tickets', priority, COUNT(*)
FROM tickets WHERE priority IS NOT NULL AND priority NOT IN ('low', 'normal', 'high', 'urgent') GROUP BY priority
UNION ALL
SELECT 'expression_charges_quantity_not_negative', 'charges', CAST(charge_id AS VARCHAR), COUNT(*)
FROM charges WHERE NOT COALESCE(quantity >= 0, false) GROUP BY charge_id
