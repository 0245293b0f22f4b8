WITH m AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month,
    COUNT(*) AS rated, COUNT(*) FILTER (WHERE satisfaction_rating = 'good') AS good
  FROM tickets WHERE satisfaction_rating IN ('good', 'bad') GROUP BY 1
), s AS (
  SELECT *, SUM(rated) OVER w AS rated_3m, SUM(good) OVER w AS good_3m
  FROM m WINDOW w AS (ORDER BY month ROWS 2 PRECEDING)
)
SELECT month, rated, good, rated_3m::BIGINT AS rated_3m, good_3m::BIGINT AS good_3m, round(good_3m / rated_3m, 4) AS satisfaction_3m FROM s
