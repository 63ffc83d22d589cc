-- Progress from recorded hours: min(100, round_half_even(100 A / P)), 0 when nothing is planned.
SELECT ProjectID, CAST(CASE WHEN P = 0 THEN 0 ELSE least(100, round_even(100 * A / P, 0)) END AS INTEGER) AS Progress
FROM (SELECT ProjectID, COALESCE(SUM(ActualHours), 0) AS A, COALESCE(SUM(PlannedHours), 0) AS P FROM deliverables GROUP BY ProjectID)
