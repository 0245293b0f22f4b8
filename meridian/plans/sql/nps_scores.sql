WITH g AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, ticket_form,
    COUNT(nps_score) AS responses,
    round(AVG(CASE WHEN nps_score >= 9 THEN 100 WHEN nps_score >= 7 THEN 0 WHEN nps_score IS NOT NULL THEN -100 END), 2) AS nps,
    COUNT(*) FILTER (WHERE nps_score >= 9) AS promoters,
    COUNT(*) FILTER (WHERE nps_score <= 6) AS detractors,
    COUNT(*) FILTER (WHERE satisfaction_rating IN ('good', 'bad')) AS rated,
    COUNT(*) FILTER (WHERE satisfaction_rating = 'good') AS good
  FROM tickets GROUP BY 1, 2
)
SELECT month, ticket_form, responses, nps, promoters, detractors, rated,
       CASE WHEN rated > 0 THEN round(good / rated, 4) END AS satisfaction
FROM g WHERE responses > 0 OR rated > 0
