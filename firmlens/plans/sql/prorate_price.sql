-- Fixed prices spread over deliverables by planned-hour share, half-even to cents.
WITH h AS (SELECT ProjectID, SUM(PlannedHours) AS h FROM deliverables WHERE PlannedHours IS NOT NULL GROUP BY ProjectID)
SELECT d.DeliverableID, d.ProjectID, CAST(round_even(p.Price * d.PlannedHours / h.h, 2) AS DECIMAL(18,2)) AS Price
FROM deliverables d JOIN projects p ON p.ProjectID = d.ProjectID JOIN h ON h.ProjectID = d.ProjectID
WHERE p.Type = 'Fixed' AND p.Price IS NOT NULL AND d.PlannedHours IS NOT NULL AND h.h > 0
