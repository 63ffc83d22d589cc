-- Planned expense budget per deliverable and category, clamped to the category range.
WITH v AS (SELECT ProjectID, CustomData, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
docs AS (SELECT ProjectID, CustomData, j FROM v WHERE json_type(j) = 'OBJECT'),
q AS (
  SELECT t.ID, t.ProjectID, t.ConsultantID,
         (SELECT h.TitleID FROM title_history h WHERE h.ConsultantID = t.ConsultantID AND h.StartDate <= p.PlannedStartDate
          ORDER BY h.StartDate DESC, h.ID DESC LIMIT 1) AS TitleID,
         CAST(CASE WHEN year(p.PlannedStartDate) - c.HireYear IS NOT NULL THEN greatest(0, year(p.PlannedStartDate) - c.HireYear) END AS INTEGER) AS Years, p.Type
  FROM project_team t LEFT JOIN projects p ON p.ProjectID = t.ProjectID LEFT JOIN consultants c ON c.ConsultantID = t.ConsultantID),
quotes AS (
  SELECT ID, ProjectID, ConsultantID, TitleID, Years,
         CAST(round_even((lo + (hi - lo) * CASE WHEN Years IS NOT NULL THEN least(CAST(Years AS DECIMAL(10,0)) / 10, 1) END) *
                         CASE Type WHEN 'Fixed' THEN 0.9 WHEN 'T&M' THEN 1.0 END, 2) AS DECIMAL(18,2)) AS Rate
  FROM q LEFT JOIN (VALUES (1, 100, 200), (2, 150, 300), (3, 200, 400), (4, 250, 500), (5, 300, 600), (6, 400, 800)) r(t, lo, hi)
       ON r.t = q.TitleID),
card AS (SELECT ProjectID, TitleID, arg_min(Rate, ID) AS Rate FROM quotes WHERE TitleID IS NOT NULL GROUP BY ProjectID, TitleID),
members AS (SELECT ProjectID, ConsultantID, MIN(ID) AS first_id FROM project_team WHERE ConsultantID IS NOT NULL GROUP BY ALL),
member_rate AS (SELECT m.ProjectID, m.ConsultantID, card.Rate FROM members m LEFT JOIN quotes qq ON qq.ID = m.first_id
                LEFT JOIN card ON card.ProjectID = m.ProjectID AND card.TitleID = qq.TitleID),
n AS (SELECT ProjectID, COUNT(*) AS n FROM members GROUP BY ALL),
hc AS (SELECT ConsultantID, year(StartDate) AS y, AVG(CAST(Salary AS DOUBLE)) / 12 / 2080 * 1.3 AS cost FROM title_history
       WHERE Salary IS NOT NULL AND StartDate IS NOT NULL AND ConsultantID IN (SELECT ConsultantID FROM consultants) GROUP BY ALL),
pm AS (SELECT p.ProjectID, p.Type, CAST(p.PlannedHours AS DOUBLE) / n.n AS h, hc.cost, CAST(mr.Rate AS DOUBLE) AS rate
       FROM members m JOIN projects p ON p.ProjectID = m.ProjectID JOIN n ON n.ProjectID = m.ProjectID
       LEFT JOIN hc ON hc.ConsultantID = m.ConsultantID AND hc.y = year(p.PlannedStartDate)
       LEFT JOIN member_rate mr ON mr.ProjectID = m.ProjectID AND mr.ConsultantID = m.ConsultantID),
lab AS (SELECT ProjectID, Type,
               CASE WHEN COUNT(*) FILTER (WHERE h * cost IS NULL) > 0 THEN NULL ELSE CAST(SUM(CAST(h * cost AS DECIMAL(38,10))) AS DOUBLE) END AS LabourCost,
               CASE WHEN COUNT(*) FILTER (WHERE h * rate IS NULL) > 0 THEN NULL ELSE CAST(SUM(CAST(h * rate AS DECIMAL(38,10))) AS DOUBLE) END AS LabourRevenue
        FROM pm GROUP BY ALL),
lines AS (SELECT d.ProjectID,
                 CASE WHEN json_type(e->'$.Amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(e->>'$.Amount' AS DOUBLE) END AS amount,
                 CASE WHEN json_type(e->'$.IsBillable') = 'BOOLEAN' THEN CAST(e->>'$.IsBillable' AS BOOLEAN) END AS billable
          FROM docs d, unnest(json_extract(d.j, '$.predefined_expenses[*]')) u(e)),
ex AS (SELECT ProjectID, CAST(SUM(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS exp,
              CAST(SUM(CAST(amount AS DECIMAL(38,10))) FILTER (WHERE billable) AS DOUBLE) AS bill FROM lines GROUP BY ALL),
fin AS (SELECT lab.ProjectID, lab.Type, lab.LabourCost, lab.LabourCost + COALESCE(ex.exp, 0) AS Cost,
               lab.LabourRevenue + COALESCE(ex.bill, 0) AS Revenue,
               CAST(round(lab.LabourRevenue + COALESCE(ex.bill, 0), 0) AS DECIMAL(18,2)) AS QuotedAmount
        FROM lab LEFT JOIN ex ON ex.ProjectID = lab.ProjectID),
cats AS (SELECT * FROM (VALUES
  (0, 'Travel', 0.15, TRUE, 1000.0, 50000.0), (1, 'Equipment', 0.10, FALSE, 2000.0, 100000.0),
  (2, 'Software Licenses', 0.08, TRUE, 1000.0, 75000.0), (3, 'Training', 0.05, TRUE, 500.0, 25000.0),
  (4, 'Subcontractor Fees', 0.20, TRUE, 5000.0, 200000.0), (5, 'Client Entertainment', 0.03, FALSE, 200.0, 10000.0),
  (6, 'Office Supplies', 0.02, FALSE, 100.0, 5000.0), (7, 'Telecommunication', 0.04, TRUE, 500.0, 15000.0),
  (8, 'Legal and Professional Fees', 0.05, FALSE, 1000.0, 50000.0), (9, 'Miscellaneous', 0.03, FALSE, 200.0, 10000.0))
  c(pos, Category, share, IsBillable, lo, hi)),
dh AS (SELECT ProjectID, SUM(PlannedHours) AS total FROM deliverables WHERE PlannedHours IS NOT NULL GROUP BY ALL),
budget AS (SELECT d.ProjectID, d.DeliverableID, c.Category, c.pos,
                  least(greatest(f.LabourCost * (CAST(d.PlannedHours AS DOUBLE) / CAST(dh.total AS DOUBLE)) * CAST(c.share AS DOUBLE), c.lo), c.hi) AS Amount,
                  c.IsBillable
           FROM deliverables d JOIN dh ON dh.ProjectID = d.ProjectID JOIN fin f ON f.ProjectID = d.ProjectID, cats c
           WHERE d.PlannedHours IS NOT NULL AND dh.total <> 0 AND f.LabourCost IS NOT NULL)
SELECT ProjectID, DeliverableID, Category, round(Amount, 6) AS Amount, IsBillable FROM budget
