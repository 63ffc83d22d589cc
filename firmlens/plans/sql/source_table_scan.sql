-- Column and row counts of the firm's tables except the plan documents.
SELECT 'business_units' AS TableName, 2 AS ColumnCount, (SELECT COUNT(*) FROM business_units) AS RowCount
UNION ALL SELECT 'locations', 3, (SELECT COUNT(*) FROM locations)
UNION ALL SELECT 'client_accounts', 5, (SELECT COUNT(*) FROM client_accounts)
UNION ALL SELECT 'consultants', 7, (SELECT COUNT(*) FROM consultants)
UNION ALL SELECT 'title_history', 7, (SELECT COUNT(*) FROM title_history)
UNION ALL SELECT 'payroll', 4, (SELECT COUNT(*) FROM payroll)
UNION ALL SELECT 'projects', 16, (SELECT COUNT(*) FROM projects)
UNION ALL SELECT 'deliverables', 13, (SELECT COUNT(*) FROM deliverables)
UNION ALL SELECT 'project_team', 6, (SELECT COUNT(*) FROM project_team)
UNION ALL SELECT 'timesheets', 6, (SELECT COUNT(*) FROM timesheets)
UNION ALL SELECT 'project_expenses', 8, (SELECT COUNT(*) FROM project_expenses)
