-- Due plan expense lines of open projects in 2016 not yet in the ledger.
WITH v AS (SELECT ProjectID, CustomData, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
docs AS (SELECT ProjectID, CustomData, j FROM v WHERE json_type(j) = 'OBJECT'),
lines AS (SELECT d.ProjectID, TRY_CAST(e->>'$.DeliverableID' AS BIGINT) AS DeliverableID,
                 CASE WHEN regexp_full_match(e->>'$.Date', '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(e->>'$.Date' AS DATE) END AS Date,
                 CAST(round(TRY_CAST(e->>'$.Amount' AS DECIMAL(24,6)), 2) AS DECIMAL(18,2)) AS Amount,
                 e->>'$.Description' AS Description, e->>'$.Category' AS Category,
                 TRY_CAST(e->>'$.IsBillable' AS BOOLEAN) AS IsBillable
          FROM docs d, unnest(json_extract(d.j, '$.predefined_expenses[*]')) u(e)
          WHERE d.ProjectID IN (SELECT ProjectID FROM projects WHERE Status IN ('Not Started', 'In Progress'))),
due AS (SELECT DISTINCT * FROM lines WHERE DeliverableID IS NOT NULL AND Amount IS NOT NULL AND Date IS NOT NULL
          AND Date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31')
SELECT * FROM due x WHERE NOT EXISTS (
  SELECT 1 FROM project_expenses p WHERE p.ProjectID = x.ProjectID AND p.DeliverableID = x.DeliverableID AND p.Date = x.Date
    AND p.Amount = x.Amount AND p.Category IS NOT DISTINCT FROM x.Category)
