-- Plan deliverables laid end to end over each project's planned window.
WITH v AS (SELECT ProjectID, CustomData, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
docs AS (SELECT ProjectID, CustomData, j FROM v WHERE json_type(j) = 'OBJECT'),
e AS (SELECT d.ProjectID, CAST(d.j->>'$.target_hours' AS DOUBLE) AS T, CAST(k AS BIGINT) AS DeliverableID,
             CAST(d.j->'$.deliverables'->k->>'$.target_hours' AS DOUBLE) AS dh
      FROM docs d, unnest(json_keys(d.j, '$.deliverables')) u(k)
      WHERE json_type(d.j->'$.target_hours') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
        AND regexp_full_match(k, '-?[0-9]+')
        AND json_type(d.j->'$.deliverables'->k->'$.target_hours') IN ('DOUBLE', 'UBIGINT', 'BIGINT')),
x AS (SELECT e.*, p.PlannedStartDate AS s, p.PlannedEndDate AS f, p.PlannedHours AS ph,
             CAST(greatest(1, floor(e.dh / e.T * (p.PlannedEndDate - p.PlannedStartDate))) AS INTEGER) AS dur
      FROM e JOIN projects p ON p.ProjectID = e.ProjectID
      WHERE e.T > 0 AND p.PlannedStartDate IS NOT NULL AND p.PlannedEndDate IS NOT NULL AND p.PlannedHours IS NOT NULL),
c AS (SELECT x.*, ROW_NUMBER() OVER (PARTITION BY ProjectID ORDER BY DeliverableID) AS i,
             SUM(dur) OVER (PARTITION BY ProjectID ORDER BY DeliverableID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM x),
dd AS (SELECT c.*, least(CAST(s + CAST(cum + i - 1 AS INTEGER) AS DATE), f) AS due FROM c),
st AS (SELECT dd.*, COALESCE(CAST(LAG(due) OVER (PARTITION BY ProjectID ORDER BY DeliverableID) + 1 AS DATE), s) AS start FROM dd)
SELECT ProjectID, DeliverableID, start AS PlannedStartDate, due AS DueDate,
       CAST(round(CAST(dh AS DECIMAL(24,6)) * ph / CAST(T AS DECIMAL(24,6)), 1) AS DECIMAL(12,1)) AS PlannedHours,
       start > due AS StartsAfterDue
FROM st
