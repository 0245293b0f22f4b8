WITH c AS (
  SELECT *, lower(trim(email)) AS email_key,
    CASE source WHEN 'crm_contact' THEN 1 WHEN 'crm_lead' THEN 2 WHEN 'product_user' THEN 3
                WHEN 'event_list' THEN 4 WHEN 'email_list' THEN 5 ELSE 6 END AS prio
  FROM contacts WHERE email IS NOT NULL
)
SELECT email_key,
  arg_min(first_name, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE first_name IS NOT NULL) AS first_name,
  arg_min(last_name, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE last_name IS NOT NULL) AS last_name,
  arg_min(job_title, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE job_title IS NOT NULL) AS job_title,
  arg_min(country, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE country IS NOT NULL) AS country,
  arg_min(account_id, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE account_id IS NOT NULL) AS account_id,
  arg_min(is_opted_in, (prio, -epoch_us(updated_at), -record_id)) FILTER (WHERE is_opted_in IS NOT NULL) AS is_opted_in,
  list_sort(list_distinct(list(source))) AS sources,
  COUNT(*) AS records
FROM c GROUP BY 1
