-- Expense totals per project and standard category (case and outer spaces ignored).
WITH m AS (SELECT *, CASE WHEN Category IS NULL THEN 'Unknown' ELSE COALESCE((
             SELECT s.name FROM (VALUES ('Travel'), ('Equipment'), ('Software Licenses'), ('Training'), ('Subcontractor Fees'),
               ('Client Entertainment'), ('Office Supplies'), ('Telecommunication'), ('Legal and Professional Fees'), ('Miscellaneous')) s(name)
             WHERE lower(s.name) = lower(regexp_replace(Category, '^\s+|\s+$', '', 'g'))), 'Other') END AS Cat
           FROM project_expenses)
SELECT ProjectID, Cat AS Category, COUNT(*) AS Lines, CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS Amount,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE IsBillable), 0) AS DECIMAL(18,2)) AS Billable,
       CAST(COALESCE(SUM(Amount) FILTER (WHERE NOT IsBillable), 0) AS DECIMAL(18,2)) AS NonBillable
FROM m GROUP BY ProjectID, Cat
