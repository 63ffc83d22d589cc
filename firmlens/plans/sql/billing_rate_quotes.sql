-- Billing rate per team row from title at planned start, experience and contract type.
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
       ON r.t = q.TitleID)
SELECT * FROM quotes
