-- Deliverables of completed projects finished, missing dates filled (lag 7).
SELECT d.DeliverableID, d.ProjectID, 'Completed' AS Status, 100 AS Progress,
       COALESCE(d.SubmissionDate, p.ActualEndDate) AS SubmissionDate,
       COALESCE(d.InvoicedDate, CASE WHEN p.Type = 'Fixed' THEN CAST(p.ActualEndDate + 7 AS DATE) END) AS InvoicedDate
FROM deliverables d JOIN projects p ON p.ProjectID = d.ProjectID WHERE p.Status = 'Completed'
