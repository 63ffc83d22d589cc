-- Planned-hour weighted mean of deliverable progress per project, half-up; 0 with nothing planned.
SELECT ProjectID, CAST(CASE WHEN P = 0 THEN 0 ELSE round(W / P, 0) END AS INTEGER) AS Progress
FROM (SELECT ProjectID, COALESCE(SUM(PlannedHours), 0) AS P, SUM(PlannedHours * COALESCE(Progress, 0)) AS W FROM deliverables GROUP BY ProjectID)
