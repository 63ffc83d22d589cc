-- Entries not covered by an assignment of the person on the deliverable's project that day.
WITH e AS (SELECT DISTINCT ON (ID) ID, ConsultantID, DeliverableID, Date, Hours FROM timesheets
           WHERE ConsultantID IS NOT NULL AND Date IS NOT NULL),
ed AS (SELECT e.*, d.ProjectID FROM e JOIN deliverables d ON d.DeliverableID = e.DeliverableID)
SELECT ID, ConsultantID, DeliverableID, ProjectID, Date, Hours,
       CASE WHEN EXISTS (SELECT 1 FROM project_team t WHERE t.ProjectID = ed.ProjectID AND t.ConsultantID = ed.ConsultantID)
            THEN 'outside_assignment' ELSE 'not_on_team' END AS Issue
FROM ed
WHERE NOT EXISTS (SELECT 1 FROM project_team t
                  WHERE t.ProjectID = ed.ProjectID AND t.ConsultantID = ed.ConsultantID
                    AND t.StartDate <= ed.Date AND (t.EndDate IS NULL OR ed.Date <= t.EndDate))
