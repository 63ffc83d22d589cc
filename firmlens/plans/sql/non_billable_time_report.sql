-- Paid hours not booked per payroll payment of a known consultant (160 hours a month).
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE ConsultantID IS NOT NULL AND Date IS NOT NULL),
b AS (SELECT ConsultantID, CAST(date_trunc('month', Date) AS DATE) AS Month, SUM(COALESCE(Hours, 0)) AS h FROM e GROUP BY ALL),
r AS (SELECT p.ConsultantID, p.EffectiveDate, CAST(COALESCE(b.h, 0) AS DECIMAL(12,1)) AS Hours, c.FirstName, c.LastName
      FROM payroll p JOIN consultants c ON c.ConsultantID = p.ConsultantID
      LEFT JOIN b ON b.ConsultantID = p.ConsultantID AND b.Month = CAST(date_trunc('month', p.EffectiveDate) AS DATE)
      WHERE p.EffectiveDate IS NOT NULL)
SELECT ConsultantID, EffectiveDate AS Date, strftime(EffectiveDate, '%Y-%m') AS YearMonth, Hours,
       CAST(CASE WHEN Hours < 160 THEN 160 - Hours ELSE 0 END AS DECIMAL(12,1)) AS NonBillableHours, FirstName, LastName
FROM r
