SELECT CAST(event_created_at AS DATE) AS event_date, user_id, top_namespace_id, event_name, any_value(stage_name) AS stage_name, COUNT(*) AS event_count
FROM {unify_events}
WHERE user_id IS NOT NULL
GROUP BY ALL
