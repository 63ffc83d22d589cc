-- Team rows with open assignments of completed projects ended on the completion date.
SELECT t.ID, t.ProjectID, t.ConsultantID, t.Role, t.StartDate,
       CASE WHEN p.ProjectID IS NOT NULL AND t.EndDate IS NULL THEN p.ActualEndDate ELSE t.EndDate END AS EndDate
FROM project_team t LEFT JOIN (SELECT ProjectID, ActualEndDate FROM projects WHERE Status = 'Completed') p ON p.ProjectID = t.ProjectID
