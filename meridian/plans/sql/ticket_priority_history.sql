-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (valid_from AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to) FROM (
WITH a AS (
  SELECT ticket_id, u.i, u.a FROM tickets,
    LATERAL (SELECT generate_subscripts(audits, 1) AS i, unnest(audits) AS a) u
), p AS (SELECT ticket_id, i, a.audit_at AS changed_at, a.new_value AS v FROM a WHERE a.field = 'priority')
SELECT ticket_id, changed_at AS valid_from, LEAD(changed_at) OVER w AS valid_to, v AS priority,
       CAST(ROW_NUMBER() OVER w AS INTEGER) AS change_number
FROM p WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, i)
)
