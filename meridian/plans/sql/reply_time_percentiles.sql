SELECT priority, ticket_form, COUNT(*) AS tickets,
  quantile_cont(first_reply_minutes, 0.5) AS median_minutes,
  quantile_cont(first_reply_minutes, 0.75) AS p75_minutes,
  quantile_cont(first_reply_minutes, 0.9) AS p90_minutes,
  round(AVG(first_reply_minutes), 4) AS mean_minutes,
  round(stddev_samp(first_reply_minutes), 4) AS stddev_minutes
FROM tickets WHERE first_reply_minutes IS NOT NULL GROUP BY 1, 2
