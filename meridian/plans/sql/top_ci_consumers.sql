WITH RECURSIVE j AS (
  SELECT namespace_id, user_id, unnest(jobs) AS j FROM ci_pipelines
), t AS (
  SELECT COALESCE(ultimate_parent_id, namespace_id) AS top_namespace_id, user_id, epoch(date_trunc('second', j.finished_at))::BIGINT - epoch(date_trunc('second', j.started_at))::BIGINT AS s
  FROM j LEFT JOIN {namespace_lineage} USING (namespace_id)
  WHERE j.finished_at IS NOT NULL AND j.started_at >= TIMESTAMPTZ '2024-01-02 00:00:00+00' AND j.started_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
), g AS (
  SELECT top_namespace_id, SUM(s)::BIGINT AS job_seconds, COUNT(*) AS jobs, COUNT(DISTINCT user_id) AS users FROM t GROUP BY 1
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY job_seconds DESC, top_namespace_id) AS INTEGER) AS position, *,
       CASE WHEN (SELECT SUM(s) FROM t) <> 0 THEN job_seconds / (SELECT SUM(s) FROM t) END AS share
FROM g QUALIFY position <= 100
