-- Invalid timesheet entries once per ID with the first failing rule.
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets),
r AS (SELECT e.*, CAST(date_trunc('month', Date) AS DATE) AS WorkMonth,
             CASE WHEN ConsultantID IS NULL OR ConsultantID NOT IN (SELECT ConsultantID FROM consultants WHERE ConsultantID IS NOT NULL) THEN 'unknown_consultant'
                  WHEN DeliverableID IS NULL OR DeliverableID NOT IN (SELECT DeliverableID FROM deliverables) THEN 'unknown_deliverable'
                  WHEN Date IS NULL THEN 'missing_date'
                  WHEN Hours IS NULL THEN 'missing_hours'
                  WHEN NOT (Hours > 0 AND Hours <= 24) THEN 'hours_out_of_range' END AS Reason
      FROM e)
SELECT ID, ConsultantID, DeliverableID, Date, Hours, RecordedAt, WorkMonth, Reason FROM r WHERE Reason IS NOT NULL
