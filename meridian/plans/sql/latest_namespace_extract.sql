-- Timestamps are returned as UTC wall-clock values without a zone.
SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at, uploaded_at AT TIME ZONE 'UTC' AS uploaded_at) FROM (
SELECT DISTINCT * FROM namespace_extracts WHERE uploaded_at = (SELECT MAX(uploaded_at) FROM namespace_extracts)
)
