-- Margin to date: revenue less booked labour cost (annual basis) and recorded expenses.
WITH q AS (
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
e AS (SELECT DISTINCT ON (ID) t.ID, t.ConsultantID, t.Date, COALESCE(t.Hours, 0) AS h, d.ProjectID
      FROM timesheets t JOIN deliverables d ON d.DeliverableID = t.DeliverableID),
hc AS (SELECT ConsultantID, year(StartDate) AS y, AVG(CAST(Salary AS DOUBLE)) / 2080 * 1.3 AS cost FROM title_history
       WHERE Salary IS NOT NULL AND StartDate IS NOT NULL AND ConsultantID IN (SELECT ConsultantID FROM consultants) GROUP BY ALL),
g AS (SELECT ProjectID, ConsultantID, year(Date) AS y, SUM(h) AS h FROM e GROUP BY ALL),
b AS (SELECT g.ProjectID, SUM(g.h) AS hrs, SUM(g.h) FILTER (WHERE hc.cost IS NULL) AS unc,
             CAST(SUM(CAST(CAST(g.h AS DOUBLE) * COALESCE(hc.cost, 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS lab,
             CAST(SUM(CAST(CAST(g.h AS DOUBLE) * COALESCE(CAST(mr.Rate AS DOUBLE), 0.0) AS DECIMAL(38,10))) AS DOUBLE) AS rated
      FROM g LEFT JOIN hc ON hc.ConsultantID = g.ConsultantID AND hc.y = g.y
      LEFT JOIN member_rate mr ON mr.ProjectID = g.ProjectID AND mr.ConsultantID = g.ConsultantID
      GROUP BY g.ProjectID),
x AS (SELECT ProjectID, CAST(SUM(Amount) AS DOUBLE) AS ex, CAST(SUM(Amount) FILTER (WHERE IsBillable) AS DOUBLE) AS bill
      FROM project_expenses GROUP BY ProjectID),
r AS (SELECT p.ProjectID, p.Type, COALESCE(b.hrs, 0) AS hrs, COALESCE(b.unc, 0) AS unc, COALESCE(b.lab, 0.0) AS lab,
             COALESCE(x.ex, 0.0) AS ex,
             CASE WHEN p.Type = 'Fixed' THEN COALESCE(CAST(p.Price AS DOUBLE), 0.0)
                  WHEN p.Type = 'T&M' THEN COALESCE(b.rated, 0.0) + COALESCE(x.bill, 0.0) END AS rev
      FROM projects p LEFT JOIN b ON b.ProjectID = p.ProjectID LEFT JOIN x ON x.ProjectID = p.ProjectID)
SELECT ProjectID, Type, CAST(hrs AS DECIMAL(12,1)) AS Hours, CAST(unc AS DECIMAL(12,1)) AS UncostedHours,
       round(lab, 6) AS LabourCost, round(ex, 6) AS Expenses, round(rev, 6) AS Revenue, round(round(rev, 6) - round(lab, 6) - round(ex, 6), 6) AS Margin
FROM r
