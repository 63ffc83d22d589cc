-- Validity and typed header fields of each plan document.
WITH v AS (SELECT ProjectID, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
w AS (SELECT ProjectID, json_type(j) = 'OBJECT' AND j IS NOT NULL AS ok, j FROM v)
SELECT ProjectID, COALESCE(ok, FALSE) AS Valid,
       CASE WHEN ok THEN CAST(COALESCE(json_array_length(j, '$.team'), 0) AS INTEGER) END AS TeamSize,
       CASE WHEN ok THEN CAST(COALESCE(len(json_keys(j, '$.deliverables')), 0) AS INTEGER) END AS DeliverableCount,
       CASE WHEN ok THEN TRY_CAST(j->>'$.target_hours' AS DOUBLE) END AS TargetHours,
       CASE WHEN ok THEN TRY_CAST(j->>'$.target_team_size' AS INTEGER) END AS TargetTeamSize,
       CASE WHEN ok THEN TRY_CAST(j->>'$.remaining_slots' AS INTEGER) END AS RemainingSlots,
       CASE WHEN ok THEN CAST(COALESCE(json_array_length(j, '$.predefined_expenses'), 0) AS INTEGER) END AS ExpenseLines,
       CASE WHEN ok THEN TRY_CAST(j->>'$.estimated_total_cost' AS DOUBLE) END AS EstimatedCost,
       CASE WHEN ok THEN TRY_CAST(j->>'$.estimated_total_revenue' AS DOUBLE) END AS EstimatedRevenue
FROM w
