-- Paid against expected pay per person and month.
WITH rows AS (
  SELECT ID, ConsultantID, StartDate, Salary,
         least(COALESCE(EndDate, DATE '2016-12-31'), DATE '2016-12-31') AS bound
  FROM title_history
  WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL AND Salary IS NOT NULL
    AND COALESCE(EventType NOT IN ('Attrition', 'Layoff'), TRUE)),
pays AS (
  SELECT r.ID AS HistoryID, r.ConsultantID, CAST(round(CAST(r.Salary AS DECIMAL(20,2)) / 12, 2) AS DECIMAL(18,2)) AS Amount,
         CAST(r.StartDate + to_months(CAST(k.k AS INTEGER)) AS DATE) AS EffectiveDate, r.bound
  FROM rows r, LATERAL (SELECT range AS k FROM range(0, 12 * (year(r.bound) - year(r.StartDate)) + month(r.bound) - month(r.StartDate) + 1)) k),
schedule AS (SELECT * FROM pays WHERE EffectiveDate <= bound),
e AS (SELECT ConsultantID, CAST(date_trunc('month', EffectiveDate) AS DATE) AS Month, CAST(SUM(Amount) AS DECIMAL(18,2)) AS ExpectedAmount
      FROM schedule GROUP BY ALL),
p AS (SELECT ConsultantID, CAST(date_trunc('month', EffectiveDate) AS DATE) AS Month, CAST(SUM(Amount) AS DECIMAL(18,2)) AS PaidAmount, COUNT(*) AS Payments
      FROM payroll WHERE ConsultantID IS NOT NULL AND EffectiveDate IS NOT NULL AND Amount IS NOT NULL GROUP BY ALL)
SELECT COALESCE(e.ConsultantID, p.ConsultantID) AS ConsultantID, COALESCE(e.Month, p.Month) AS Month,
       e.ExpectedAmount, p.PaidAmount, COALESCE(p.Payments, 0) AS Payments,
       CASE WHEN p.PaidAmount IS NULL THEN 'missing' WHEN e.ExpectedAmount IS NULL THEN 'unexpected'
            WHEN abs(p.PaidAmount - e.ExpectedAmount) <= 0.05 * e.ExpectedAmount + 0.01 THEN 'ok' ELSE 'mismatch' END AS Status
FROM e FULL OUTER JOIN p ON p.ConsultantID = e.ConsultantID AND p.Month = e.Month
