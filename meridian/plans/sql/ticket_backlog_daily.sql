WITH a AS (
  SELECT ticket_id, generate_subscripts(audits, 1) AS i, unnest(audits) AS a FROM tickets
), m AS (
  SELECT t.ticket_id, d::DATE AS backlog_date, (d::DATE + 1)::TIMESTAMP AS midnight, (created_at AT TIME ZONE 'UTC')::DATE AS created
  FROM tickets t, generate_series(DATE '2020-01-01', DATE '2024-01-31', INTERVAL 1 DAY) g(d)
  WHERE created_at AT TIME ZONE 'UTC' < midnight AND (solved_at IS NULL OR solved_at AT TIME ZONE 'UTC' >= midnight)
), v AS (
  SELECT m.ticket_id, backlog_date, any_value(created) AS created,
         max(struct_pack(t := a.audit_at, i := i, v := a.new_value)) FILTER (a.field = 'priority').v AS priority,
         max(struct_pack(t := a.audit_at, i := i, v := a.new_value)) FILTER (a.field = 'sla_policy').v AS sla_policy
  FROM m LEFT JOIN a ON a.ticket_id = m.ticket_id AND a.a.audit_at AT TIME ZONE 'UTC' < midnight
  GROUP BY 1, 2
)
SELECT backlog_date, priority, sla_policy, COUNT(*) AS open_tickets, SUM(backlog_date - created)::BIGINT AS total_age_days, MAX(backlog_date - created)::INTEGER AS oldest_age_days
FROM v GROUP BY 1, 2, 3
