-- Hours per consultant and day, entries counted once per ID.
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE ConsultantID IS NOT NULL AND Date IS NOT NULL)
SELECT ConsultantID, Date, CAST(SUM(COALESCE(Hours, 0)) AS DECIMAL(12,1)) AS Hours, COUNT(*) AS Entries
FROM e GROUP BY ConsultantID, Date
