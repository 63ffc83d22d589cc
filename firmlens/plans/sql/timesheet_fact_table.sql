-- Every time entry once, with title held, unit, project and client.
SELECT e.ID, e.ConsultantID, e.DeliverableID, e.Date, e.Hours, h.ID AS HistoryID, h.TitleID, c.BusinessUnitID, d.ProjectID, p.ClientID, p.Type AS ProjectType
FROM (SELECT DISTINCT ON (ID) * FROM timesheets) e
LEFT JOIN (SELECT ConsultantID, StartDate, TitleID, ID, LEAD(StartDate) OVER (PARTITION BY ConsultantID ORDER BY StartDate) AS until
           FROM (SELECT DISTINCT ON (ConsultantID, StartDate) * FROM title_history WHERE StartDate IS NOT NULL
                 ORDER BY ConsultantID, StartDate, ID DESC)) h
       ON h.ConsultantID = e.ConsultantID AND h.StartDate <= e.Date AND (h.until IS NULL OR e.Date < h.until)
LEFT JOIN consultants c ON c.ConsultantID = e.ConsultantID
LEFT JOIN deliverables d ON d.DeliverableID = e.DeliverableID
LEFT JOIN projects p ON p.ProjectID = d.ProjectID
