-- Booked against planned hours per deliverable.
WITH e AS (SELECT DISTINCT ON (ID) ID, DeliverableID, Hours FROM timesheets),
b AS (SELECT DeliverableID, SUM(COALESCE(Hours, 0)) AS booked FROM e GROUP BY DeliverableID)
SELECT d.DeliverableID, d.ProjectID, d.PlannedHours,
       CAST(COALESCE(b.booked, 0) AS DECIMAL(12,1)) AS BookedHours,
       CAST(COALESCE(b.booked, 0) - d.PlannedHours AS DECIMAL(12,1)) AS Variance,
       CASE WHEN d.PlannedHours IS NULL OR d.PlannedHours = 0 THEN NULL
            ELSE CAST(COALESCE(b.booked, 0) AS DOUBLE) / CAST(d.PlannedHours AS DOUBLE) - 1 END AS Overrun
FROM deliverables d LEFT JOIN b ON b.DeliverableID = d.DeliverableID
