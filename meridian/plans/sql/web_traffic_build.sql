WITH sessions AS (
  SELECT *, session_start::DATE AS traffic_date FROM {page_views_and_sessions}
), first_dates AS (
  SELECT domain_userid, MIN(traffic_date) AS first_date FROM sessions GROUP BY 1
)
SELECT traffic_date, COUNT(*) AS sessions, COUNT(DISTINCT domain_userid) AS visitors,
       COUNT(DISTINCT domain_userid) FILTER (WHERE first_date = traffic_date) AS new_visitors,
       SUM(page_views) AS page_views, COUNT(*) FILTER (WHERE page_views = 1) AS bounced_sessions,
       SUM(engaged_seconds) AS engaged_seconds
FROM sessions LEFT JOIN first_dates USING (domain_userid) GROUP BY 1
