-- Clean timesheet entries once per ID with their work month.
SELECT ID, ConsultantID, DeliverableID, Date, Hours, RecordedAt, CAST(date_trunc('month', Date) AS DATE) AS WorkMonth
FROM (SELECT DISTINCT ON (ID) * FROM timesheets) e
WHERE ConsultantID IN (SELECT ConsultantID FROM consultants) AND DeliverableID IN (SELECT DeliverableID FROM deliverables)
  AND Date IS NOT NULL AND Hours IS NOT NULL AND Hours > 0 AND Hours <= 24
