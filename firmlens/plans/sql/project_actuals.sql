-- Actual start and end from deliverables, cutoff 2016-12-31.
SELECT p.ProjectID, d.s AS ActualStart,
       CASE WHEN d.n > 0 AND d.open_n = 0 AND p.PlannedEndDate <= DATE '2016-12-31' THEN d.e END AS ActualEnd
FROM projects p LEFT JOIN (
  SELECT ProjectID, MIN(ActualStartDate) AS s, MAX(SubmissionDate) AS e, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE Status IS DISTINCT FROM 'Completed') AS open_n
  FROM deliverables GROUP BY ProjectID) d ON d.ProjectID = p.ProjectID
