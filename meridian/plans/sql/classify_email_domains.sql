WITH c AS (
  SELECT record_id, email, (email IS NULL OR trim(email) = '' OR NOT contains(email, '@')) AS missing FROM contacts
)
SELECT record_id,
  CASE WHEN missing THEN NULL ELSE lower(trim(split_part(email, '@', -1))) END AS email_domain,
  CASE WHEN missing THEN 'Missing'
       WHEN lower(trim(split_part(email, '@', -1))) IN ('freemail.example', 'webpost.example', 'inbox.example.net') THEN 'Personal Email Domain'
       ELSE 'Business Email Domain' END AS email_domain_type,
  CASE WHEN missing THEN false
       ELSE starts_with(lower(trim(split_part(email, '@', 1))), 'noreply') OR starts_with(lower(trim(split_part(email, '@', 1))), 'no-reply') END AS is_junk
FROM c
