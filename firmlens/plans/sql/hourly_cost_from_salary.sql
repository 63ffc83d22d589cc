-- Salary-based hourly cost for 2016 (monthly basis): mean salary / 12 / 2080 x 1.3.
SELECT c.ConsultantID, s.avg_salary / 12 / 2080 * 1.3 AS HourlyCost
FROM consultants c LEFT JOIN (
  SELECT ConsultantID, AVG(CAST(Salary AS DOUBLE)) AS avg_salary FROM title_history
  WHERE Salary IS NOT NULL AND year(StartDate) = 2016 GROUP BY ConsultantID) s ON s.ConsultantID = c.ConsultantID
