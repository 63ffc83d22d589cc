-- Null and repeated primary keys, and references to missing keys.
WITH pk AS (
  SELECT 'business_units' AS t, 'BusinessUnitID' AS c, CAST(BusinessUnitID AS VARCHAR) AS v FROM business_units
  UNION ALL SELECT 'locations', 'LocationID', CAST(LocationID AS VARCHAR) FROM locations
  UNION ALL SELECT 'client_accounts', 'ClientID', CAST(ClientID AS VARCHAR) FROM client_accounts
  UNION ALL SELECT 'consultants', 'ConsultantID', ConsultantID FROM consultants
  UNION ALL SELECT 'title_history', 'ID', CAST(ID AS VARCHAR) FROM title_history
  UNION ALL SELECT 'payroll', 'PayRollID', CAST(PayRollID AS VARCHAR) FROM payroll
  UNION ALL SELECT 'projects', 'ProjectID', CAST(ProjectID AS VARCHAR) FROM projects
  UNION ALL SELECT 'deliverables', 'DeliverableID', CAST(DeliverableID AS VARCHAR) FROM deliverables
  UNION ALL SELECT 'project_team', 'ID', CAST(ID AS VARCHAR) FROM project_team
  UNION ALL SELECT 'timesheets', 'ID', CAST(ID AS VARCHAR) FROM timesheets
  UNION ALL SELECT 'project_expenses', 'ProjectExpenseID', CAST(ProjectExpenseID AS VARCHAR) FROM project_expenses
  UNION ALL SELECT 'project_plans', 'ProjectID', CAST(ProjectID AS VARCHAR) FROM project_plans),
fk AS (
  SELECT 'consultants' AS t, 'BusinessUnitID' AS c, CAST(BusinessUnitID AS VARCHAR) AS v, BusinessUnitID IN (SELECT BusinessUnitID FROM business_units) AS ok FROM consultants WHERE BusinessUnitID IS NOT NULL
  UNION ALL SELECT 'projects', 'UnitID', CAST(UnitID AS VARCHAR), UnitID IN (SELECT BusinessUnitID FROM business_units) FROM projects WHERE UnitID IS NOT NULL
  UNION ALL SELECT 'client_accounts', 'LocationID', CAST(LocationID AS VARCHAR), LocationID IN (SELECT LocationID FROM locations) FROM client_accounts WHERE LocationID IS NOT NULL
  UNION ALL SELECT 'projects', 'ClientID', CAST(ClientID AS VARCHAR), ClientID IN (SELECT ClientID FROM client_accounts) FROM projects WHERE ClientID IS NOT NULL
  UNION ALL SELECT 'title_history', 'ConsultantID', ConsultantID, ConsultantID IN (SELECT ConsultantID FROM consultants) FROM title_history WHERE ConsultantID IS NOT NULL
  UNION ALL SELECT 'payroll', 'ConsultantID', ConsultantID, ConsultantID IN (SELECT ConsultantID FROM consultants) FROM payroll WHERE ConsultantID IS NOT NULL
  UNION ALL SELECT 'project_team', 'ConsultantID', ConsultantID, ConsultantID IN (SELECT ConsultantID FROM consultants) FROM project_team WHERE ConsultantID IS NOT NULL
  UNION ALL SELECT 'timesheets', 'ConsultantID', ConsultantID, ConsultantID IN (SELECT ConsultantID FROM consultants) FROM timesheets WHERE ConsultantID IS NOT NULL
  UNION ALL SELECT 'deliverables', 'ProjectID', CAST(ProjectID AS VARCHAR), ProjectID IN (SELECT ProjectID FROM projects) FROM deliverables WHERE ProjectID IS NOT NULL
  UNION ALL SELECT 'project_team', 'ProjectID', CAST(ProjectID AS VARCHAR), ProjectID IN (SELECT ProjectID FROM projects) FROM project_team WHERE ProjectID IS NOT NULL
  UNION ALL SELECT 'project_expenses', 'ProjectID', CAST(ProjectID AS VARCHAR), ProjectID IN (SELECT ProjectID FROM projects) FROM project_expenses WHERE ProjectID IS NOT NULL
  UNION ALL SELECT 'project_plans', 'ProjectID', CAST(ProjectID AS VARCHAR), ProjectID IN (SELECT ProjectID FROM projects) FROM project_plans WHERE ProjectID IS NOT NULL
  UNION ALL SELECT 'timesheets', 'DeliverableID', CAST(DeliverableID AS VARCHAR), DeliverableID IN (SELECT DeliverableID FROM deliverables) FROM timesheets WHERE DeliverableID IS NOT NULL
  UNION ALL SELECT 'project_expenses', 'DeliverableID', CAST(DeliverableID AS VARCHAR), DeliverableID IN (SELECT DeliverableID FROM deliverables) FROM project_expenses WHERE DeliverableID IS NOT NULL)
SELECT 'null_key' AS Kind, t AS TableName, c AS ColumnName, CAST(NULL AS VARCHAR) AS Value, COUNT(*) AS "Rows" FROM pk WHERE v IS NULL GROUP BY t, c
UNION ALL
SELECT 'duplicate_key', t, c, v, COUNT(*) FROM pk WHERE v IS NOT NULL GROUP BY t, c, v HAVING COUNT(*) > 1
UNION ALL
SELECT 'orphan', t, c, v, COUNT(*) FROM fk WHERE NOT ok GROUP BY t, c, v
