-- Booked hours of paid staff against 160 paid hours per person, per unit and month.
WITH paid AS (SELECT DISTINCT ConsultantID, CAST(date_trunc('month', EffectiveDate) AS DATE) AS Month FROM payroll
              WHERE ConsultantID IS NOT NULL AND EffectiveDate >= DATE '2015-01-01' AND EffectiveDate < DATE '2017-01-01'),
e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE ConsultantID IS NOT NULL AND Date IS NOT NULL),
b AS (SELECT ConsultantID, CAST(date_trunc('month', Date) AS DATE) AS Month, SUM(COALESCE(Hours, 0)) AS h FROM e GROUP BY ALL),
g AS (SELECT c.BusinessUnitID, paid.Month, COUNT(*) AS PaidPeople, CAST(SUM(COALESCE(b.h, 0)) AS DECIMAL(12,1)) AS BookedHours
      FROM paid LEFT JOIN b ON b.ConsultantID = paid.ConsultantID AND b.Month = paid.Month
      LEFT JOIN consultants c ON c.ConsultantID = paid.ConsultantID GROUP BY ALL)
SELECT BusinessUnitID, Month, PaidPeople, BookedHours, CAST(160 * PaidPeople AS BIGINT) AS CapacityHours,
       CAST(BookedHours AS DOUBLE) / (160 * PaidPeople) AS Utilisation
FROM g
