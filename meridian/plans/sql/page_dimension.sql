WITH u AS (SELECT DISTINCT page_url FROM raw_events),
p AS (
  SELECT page_url,
    lower(regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1)) AS host,
    regexp_replace(regexp_extract(page_url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '[0-9]+', ':id', 'g') AS d,
    regexp_extract(page_url, '^[^?#]*\?([^#]*)', 1) AS q
  FROM u
), c AS (
  SELECT *, CASE WHEN ends_with(d, '/') AND d <> '/' THEN d[1:-2] ELSE d END AS clean_path FROM p
)
SELECT page_url, host, clean_path,
  list_filter(string_split(clean_path, '/'), lambda s: s <> '')[1] AS path_group_1,
  list_filter(string_split(clean_path, '/'), lambda s: s <> '')[2] AS path_group_2,
  CASE WHEN regexp_matches(q, '(^|&)utm_source=') THEN regexp_extract(q, '(?:^|&)utm_source=([^&]*)', 1) END AS utm_source,
  CASE WHEN regexp_matches(q, '(^|&)utm_medium=') THEN regexp_extract(q, '(?:^|&)utm_medium=([^&]*)', 1) END AS utm_medium,
  CASE WHEN regexp_matches(q, '(^|&)utm_campaign=') THEN regexp_extract(q, '(?:^|&)utm_campaign=([^&]*)', 1) END AS utm_campaign
FROM c
