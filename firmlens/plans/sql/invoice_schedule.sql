-- Fixed-price deliverables invoiced per unit and month.
SELECT p.UnitID AS BusinessUnitID, CAST(date_trunc('month', d.InvoicedDate) AS DATE) AS Month, COUNT(*) AS Deliverables,
       CAST(COALESCE(SUM(d.Price), 0) AS DECIMAL(18,2)) AS Amount, COUNT(*) FILTER (WHERE d.Price IS NULL) AS Unpriced
FROM deliverables d JOIN projects p ON p.ProjectID = d.ProjectID
WHERE d.InvoicedDate IS NOT NULL AND p.Type = 'Fixed' GROUP BY ALL
