-- Hours and entries per consultant and month over distinct entry IDs.
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE ConsultantID IS NOT NULL AND Date IS NOT NULL)
SELECT ConsultantID, CAST(date_trunc('month', Date) AS DATE) AS Month, CAST(SUM(COALESCE(Hours, 0)) AS DECIMAL(12,1)) AS Hours, COUNT(*) AS Entries
FROM e GROUP BY ALL
