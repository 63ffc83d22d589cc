-- Billings of time-and-material projects up to 2016-12-31 against their budgets.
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
      FROM timesheets t JOIN deliverables d ON d.DeliverableID = t.DeliverableID JOIN projects p ON p.ProjectID = d.ProjectID
      WHERE p.Type = 'T&M' AND t.Date IS NOT NULL),
lines AS (
  SELECT e.ProjectID, CAST(e.Date AS DATE) AS Day, e.h * COALESCE(mr.Rate, 0) AS fee, 0 AS exp, CASE WHEN mr.Rate IS NULL THEN e.h ELSE 0 END AS unrated
  FROM e LEFT JOIN member_rate mr ON mr.ProjectID = e.ProjectID AND mr.ConsultantID = e.ConsultantID
  UNION ALL
  SELECT x.ProjectID, x.Date, 0, COALESCE(x.Amount, 0), 0 FROM project_expenses x JOIN projects p ON p.ProjectID = x.ProjectID
  WHERE p.Type = 'T&M' AND x.IsBillable AND x.Date IS NOT NULL),
days AS (SELECT ProjectID, Day, SUM(fee + exp) AS b FROM lines WHERE Day <= DATE '2016-12-31' GROUP BY ALL),
sofar AS (SELECT *, SUM(b) OVER (PARTITION BY ProjectID ORDER BY Day) AS s FROM days)
SELECT p.ProjectID, p.EstimatedBudget, CAST(round(COALESCE(SUM(b), 0), 2) AS DECIMAL(18,2)) AS Billed,
       CASE WHEN p.EstimatedBudget > 0 THEN CAST(round(COALESCE(SUM(b), 0), 2) AS DOUBLE) / CAST(p.EstimatedBudget AS DOUBLE) END AS Share,
       MIN(Day) FILTER (WHERE p.EstimatedBudget > 0 AND s >= p.EstimatedBudget) AS ExhaustedOn
FROM projects p LEFT JOIN sofar USING (ProjectID) WHERE p.Type = 'T&M' GROUP BY p.ProjectID, p.EstimatedBudget
