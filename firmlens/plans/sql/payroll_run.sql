-- Monthly pay schedule to 2016 from non-marker history rows, numbered by date, person, history row.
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
schedule AS (SELECT * FROM pays WHERE EffectiveDate <= bound)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY EffectiveDate, ConsultantID, HistoryID) AS BIGINT) AS PayRollID,
       ConsultantID, Amount, EffectiveDate
FROM schedule
