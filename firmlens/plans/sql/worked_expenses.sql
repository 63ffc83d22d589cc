-- Expense estimate per worked deliverable and category, to the nearest hundred, on the first worked day.
WITH m AS (SELECT DISTINCT ProjectID, ConsultantID FROM project_team WHERE ConsultantID IS NOT NULL),
pay AS (SELECT ConsultantID, year(EffectiveDate) AS y, CAST(SUM(Amount) AS DOUBLE) / COUNT(Amount) * 12 / 2080 * 1.3 AS cost FROM payroll
        WHERE Amount IS NOT NULL AND EffectiveDate IS NOT NULL GROUP BY ALL),
lab AS (SELECT p.ProjectID,
               CAST(SUM(CAST(CASE WHEN c.ConsultantID IS NOT NULL THEN COALESCE(pay.cost, 0.0) END * CAST(COALESCE(p.PlannedHours, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) AS C
        FROM m JOIN projects p ON p.ProjectID = m.ProjectID
        LEFT JOIN consultants c ON c.ConsultantID = m.ConsultantID
        LEFT JOIN pay ON pay.ConsultantID = m.ConsultantID AND pay.y = year(p.PlannedStartDate)
        GROUP BY p.ProjectID),
w AS (SELECT d.DeliverableID, d.ProjectID, d.PlannedHours, p.PlannedHours AS ph, lab.C,
             greatest(COALESCE(d.ActualStartDate, d.PlannedStartDate), p.PlannedStartDate) AS f,
             least(COALESCE(d.SubmissionDate, d.DueDate), DATE '2016-12-31', COALESCE(p.ActualEndDate, p.PlannedEndDate)) AS t
      FROM deliverables d JOIN projects p ON p.ProjectID = d.ProjectID JOIN lab ON lab.ProjectID = d.ProjectID
      WHERE lab.C IS NOT NULL),
days AS (SELECT DISTINCT DeliverableID, Date FROM (SELECT DISTINCT ON (ID) DeliverableID, Date FROM timesheets)),
fd AS (SELECT w.*, (SELECT MIN(x.Date) FROM days x WHERE x.DeliverableID = w.DeliverableID AND x.Date BETWEEN w.f AND w.t) AS Date
       FROM w WHERE w.f < w.t),
cats AS (SELECT * FROM (VALUES
  (0, 'Travel', 0.15, TRUE, 1000.0, 50000.0), (1, 'Equipment', 0.10, FALSE, 2000.0, 100000.0),
  (2, 'Software Licenses', 0.08, TRUE, 1000.0, 75000.0), (3, 'Training', 0.05, TRUE, 500.0, 25000.0),
  (4, 'Subcontractor Fees', 0.20, TRUE, 5000.0, 200000.0), (5, 'Client Entertainment', 0.03, FALSE, 200.0, 10000.0),
  (6, 'Office Supplies', 0.02, FALSE, 100.0, 5000.0), (7, 'Telecommunication', 0.04, TRUE, 500.0, 15000.0),
  (8, 'Legal and Professional Fees', 0.05, FALSE, 1000.0, 50000.0), (9, 'Miscellaneous', 0.03, FALSE, 200.0, 10000.0))
  c(pos, Category, share, IsBillable, lo, hi))
SELECT fd.ProjectID, fd.DeliverableID, c.Category, fd.Date,
       CAST(round_even(CAST(fd.C * CAST(c.share AS DOUBLE) *
            CASE WHEN COALESCE(fd.ph, 0) = 0 THEN 1.0 ELSE CAST(fd.PlannedHours AS DOUBLE) / CAST(fd.ph AS DOUBLE) END AS DECIMAL(38,6)), -2) AS DECIMAL(18,2)) AS Amount,
       c.IsBillable
FROM fd, cats c
WHERE fd.Date IS NOT NULL
  AND round_even(CAST(fd.C * CAST(c.share AS DOUBLE) * CASE WHEN COALESCE(fd.ph, 0) = 0 THEN 1.0 ELSE CAST(fd.PlannedHours AS DOUBLE) / CAST(fd.ph AS DOUBLE) END AS DECIMAL(38,6)), -2) > 0
