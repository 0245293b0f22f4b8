WITH r AS (
  SELECT *, created_at + to_minutes(first_reply_minutes) AS reply_at FROM tickets WHERE first_reply_minutes IS NOT NULL
), a AS (
  SELECT r.ticket_id, u.i, u.a FROM r, LATERAL (SELECT generate_subscripts(r.audits, 1) AS i, unnest(r.audits) AS a) u
), inforce AS (
  SELECT a.ticket_id, arg_max(a.a.new_value, (a.a.audit_at, a.i)) AS v, COUNT(*) AS n
  FROM a JOIN r USING (ticket_id) WHERE a.a.field = 'priority' AND a.a.audit_at <= r.reply_at GROUP BY 1
), p AS (
  SELECT r.*, CASE WHEN inforce.n > 0 THEN inforce.v ELSE r.priority END AS pr FROM r LEFT JOIN inforce USING (ticket_id)
), t AS (
  SELECT *, CASE pr WHEN 'urgent' THEN 30 WHEN 'high' THEN 240 WHEN 'normal' THEN 480 WHEN 'low' THEN 1440 END
    + CASE WHEN (pr = 'high' AND (dayofweek(created_at AT TIME ZONE 'UTC') IN (0, 6) OR (dayofweek(created_at AT TIME ZONE 'UTC') = 5 AND hour(created_at AT TIME ZONE 'UTC') >= 20)))
             OR (pr = 'normal' AND (dayofweek(created_at AT TIME ZONE 'UTC') IN (0, 6) OR (dayofweek(created_at AT TIME ZONE 'UTC') = 5 AND hour(created_at AT TIME ZONE 'UTC') >= 16)))
           THEN 2880 ELSE 0 END AS target
  FROM p
)
SELECT ticket_id, pr AS priority_at_reply, first_reply_minutes, CAST(target AS INTEGER) AS target_minutes,
       first_reply_minutes <= target AS sla_met
FROM t
