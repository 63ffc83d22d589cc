-- Deliverable status from timesheets as of 2016-12-31, invoice lag 7 days.
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE Date <= DATE '2016-12-31' AND Hours IS NOT NULL),
daily AS (SELECT DeliverableID, Date, SUM(Hours) AS h FROM e GROUP BY ALL),
run AS (SELECT daily.*, SUM(h) OVER (PARTITION BY DeliverableID ORDER BY Date) AS cum FROM daily),
d AS (SELECT d.DeliverableID, d.PlannedHours AS P, p.Type,
             COALESCE((SELECT SUM(h) FROM daily x WHERE x.DeliverableID = d.DeliverableID), 0) AS A,
             (SELECT MIN(Date) FROM daily x WHERE x.DeliverableID = d.DeliverableID) AS FirstWorked,
             (SELECT MIN(Date) FROM run x WHERE x.DeliverableID = d.DeliverableID AND x.cum >= d.PlannedHours) AS reached
      FROM deliverables d LEFT JOIN projects p ON p.ProjectID = d.ProjectID),
s AS (SELECT *, P IS NOT NULL AND A >= P AS done FROM d)
SELECT DeliverableID, CAST(A AS DECIMAL(12,1)) AS ActualHours, FirstWorked,
       CASE WHEN done THEN 'Completed' WHEN A > 0 THEN 'In Progress' ELSE 'Not Started' END AS Status,
       CAST(CASE WHEN done THEN 100 WHEN A > 0 THEN CASE WHEN P IS NULL OR P = 0 THEN NULL ELSE least(99, floor(100 * A / P)) END ELSE 0 END AS INTEGER) AS Progress,
       CASE WHEN done THEN reached END AS SubmissionDate,
       CASE WHEN done AND Type = 'Fixed' THEN CAST(reached + 7 AS DATE) END AS InvoicedDate
FROM s
