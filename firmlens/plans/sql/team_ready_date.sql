-- Latest 2016 title-period start among each project's members, at least 2016-01-01.
WITH s AS (SELECT ConsultantID, MAX(StartDate) AS s FROM title_history WHERE year(StartDate) = 2016 GROUP BY ConsultantID),
m AS (SELECT DISTINCT ProjectID, ConsultantID FROM project_team WHERE ProjectID IS NOT NULL)
SELECT m.ProjectID, CASE WHEN MAX(s.s) IS NULL THEN DATE '2016-01-01' ELSE greatest(DATE '2016-01-01', MAX(s.s)) END AS ReadyDate
FROM m LEFT JOIN s ON s.ConsultantID = m.ConsultantID GROUP BY m.ProjectID
