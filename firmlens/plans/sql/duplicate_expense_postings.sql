-- Extra copies of expense lines and the smallest ID kept.
SELECT ProjectExpenseID, KeptID, ProjectID, Amount FROM (
  SELECT *, MIN(ProjectExpenseID) OVER (PARTITION BY ProjectID, DeliverableID, Date, Amount, Description, Category, IsBillable) AS KeptID
  FROM project_expenses) WHERE ProjectExpenseID <> KeptID
