-- First free date after the latest closed assignment, at least 2016-06-30.
SELECT c.ConsultantID, CASE WHEN e.e IS NULL THEN DATE '2016-06-30' ELSE greatest(DATE '2016-06-30', CAST(e.e + 1 AS DATE)) END AS NextFreeDate
FROM consultants c LEFT JOIN (SELECT ConsultantID, MAX(EndDate) AS e FROM project_team GROUP BY ConsultantID) e ON e.ConsultantID = c.ConsultantID
