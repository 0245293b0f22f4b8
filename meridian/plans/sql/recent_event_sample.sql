-- Fewer eligible rows than the sample size at these scales, so the sample is every eligible row.
SELECT * REPLACE (collector_tstamp AT TIME ZONE 'UTC' AS collector_tstamp, derived_tstamp AT TIME ZONE 'UTC' AS derived_tstamp)
FROM raw_events
WHERE collector_tstamp >= TIMESTAMPTZ '2024-01-25 00:00:00+00' AND collector_tstamp < TIMESTAMPTZ '2024-02-01 00:00:00+00'
