-- Cost-plus quote: members at full planned hours, non-billable expenses, then 20% margin or 1.10 buffer.
WITH m AS (SELECT DISTINCT ProjectID, ConsultantID FROM project_team WHERE ConsultantID IS NOT NULL),
hc AS (SELECT c.ConsultantID, y.y, COALESCE(p.m * 12 / 2080 * 1.3, 0.0) AS cost
       FROM consultants c CROSS JOIN (SELECT DISTINCT year(PlannedStartDate) AS y FROM projects) y
       LEFT JOIN (SELECT ConsultantID, year(EffectiveDate) AS y, CAST(SUM(Amount) AS DOUBLE) / COUNT(Amount) AS m FROM payroll
                  WHERE Amount IS NOT NULL AND EffectiveDate IS NOT NULL GROUP BY ALL) p ON p.ConsultantID = c.ConsultantID AND p.y IS NOT DISTINCT FROM y.y),
lab AS (SELECT p.ProjectID, p.Type, CAST(SUM(CAST(hc.cost * CAST(COALESCE(p.PlannedHours, 0) AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) AS LabourCost
        FROM m JOIN projects p ON p.ProjectID = m.ProjectID
        LEFT JOIN hc ON hc.ConsultantID = m.ConsultantID AND hc.y IS NOT DISTINCT FROM year(p.PlannedStartDate)
        GROUP BY p.ProjectID, p.Type),
ex AS (SELECT ProjectID, CAST(SUM(Amount) FILTER (WHERE IsBillable = FALSE) AS DOUBLE) AS nb,
              CAST(SUM(Amount) FILTER (WHERE IsBillable) AS DOUBLE) AS b FROM project_expenses GROUP BY ProjectID),
x AS (SELECT lab.ProjectID, lab.Type, lab.LabourCost + COALESCE(ex.nb, 0) AS Cost, COALESCE(ex.b, 0.0) AS Billable
      FROM lab LEFT JOIN ex ON ex.ProjectID = lab.ProjectID)
SELECT ProjectID, Type, round(Cost, 6) AS Cost, round(Billable, 6) AS Billable,
       CAST(round(CASE WHEN Type = 'Fixed' THEN Cost * 1.2 + Billable WHEN Type = 'T&M' THEN (Cost + Billable) * 1.1 END, 0) AS DECIMAL(18,2)) AS Quote
FROM x
