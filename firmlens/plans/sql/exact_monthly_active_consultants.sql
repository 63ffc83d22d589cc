-- Exact distinct consultants booking time per unit and month (reference for the approximate job).
SELECT c.BusinessUnitID, CAST(date_trunc('month', t.Date) AS DATE) AS Month,
       CAST(COUNT(DISTINCT t.ConsultantID) AS DOUBLE) AS ActiveConsultants
FROM timesheets t LEFT JOIN consultants c ON c.ConsultantID = t.ConsultantID
WHERE t.ConsultantID IS NOT NULL AND t.Date IS NOT NULL
GROUP BY ALL
