-- Payroll-based hourly cost for 2016: mean payment x 12 / 2080 x 1.3, 0 without payments.
SELECT c.ConsultantID, COALESCE(p.m * 12 / 2080 * 1.3, 0.0) AS HourlyCost
FROM consultants c LEFT JOIN (
  SELECT ConsultantID, CAST(SUM(Amount) AS DOUBLE) / COUNT(Amount) AS m FROM payroll
  WHERE Amount IS NOT NULL AND year(EffectiveDate) = 2016 GROUP BY ConsultantID) p ON p.ConsultantID = c.ConsultantID
