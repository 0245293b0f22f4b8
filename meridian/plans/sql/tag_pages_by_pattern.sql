WITH u AS (SELECT DISTINCT page_url FROM raw_events),
c AS (
  SELECT page_url, list_sort(list_distinct(list_filter([
    CASE WHEN contains(page_url, '/pricing/') THEN 'pricing' END,
    CASE WHEN contains(page_url, '/-/issues/') THEN 'plan' END,
    CASE WHEN contains(page_url, '/-/merge_requests/') THEN 'create' END,
    CASE WHEN contains(page_url, '/-/pipelines/') THEN 'verify' END,
    CASE WHEN contains(page_url, '/-/jobs/') THEN 'verify' END,
    CASE WHEN contains(page_url, 'docs.') THEN 'docs' END], lambda x: x IS NOT NULL))) AS cats
  FROM u
)
SELECT page_url, CASE WHEN len(cats) > 0 THEN cats ELSE ['unclassified'] END AS categories FROM c
