WITH r AS (
  SELECT 'account_has_segment' AS rule_name, COUNT(*) AS checked_rows,
         COUNT(*) FILTER (WHERE sales_segment IS NOT NULL AND trim(sales_segment) <> '') AS passed_rows, 90.0 AS threshold FROM accounts
  UNION ALL SELECT 'account_has_country', COUNT(*), COUNT(*) FILTER (WHERE billing_country IS NOT NULL), 95.0 FROM accounts
  UNION ALL SELECT 'contact_has_email', COUNT(*), COUNT(*) FILTER (WHERE email IS NOT NULL AND contains(email, '@')), 95.0 FROM contacts
  UNION ALL SELECT 'contact_email_clean', COUNT(*), COUNT(*) FILTER (WHERE email = lower(trim(email))), 80.0 FROM contacts WHERE email IS NOT NULL
)
SELECT rule_name, checked_rows, passed_rows, round(100.0 * passed_rows / checked_rows, 2) AS pass_pct, threshold,
       round(100.0 * passed_rows / checked_rows, 2) > threshold AS passed
FROM r
