SELECT touchpoint_id, model, weight FROM (
  SELECT touchpoint_id, 'first' AS model, first_weight AS weight FROM touchpoints
  UNION ALL SELECT touchpoint_id, 'u_shape', u_weight FROM touchpoints
  UNION ALL SELECT touchpoint_id, 'w_shape', w_weight FROM touchpoints
  UNION ALL SELECT touchpoint_id, 'full_path', full_weight FROM touchpoints
  UNION ALL SELECT touchpoint_id, 'custom', custom_weight FROM touchpoints
) WHERE weight IS NOT NULL
