-- Seats per title below the manager, cut from the largest quota until the team fits.
WITH RECURSIVE v AS (SELECT ProjectID, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
n AS (SELECT ProjectID, CAST(j->>'$.target_team_size' AS INTEGER) AS n FROM v
      WHERE json_type(j) = 'OBJECT' AND json_type(j->'$.target_team_size') IN ('UBIGINT', 'BIGINT')),
q0 AS (SELECT ProjectID, n,
              [greatest(1, round_even((n - 1) * 0.40, 0)), greatest(1, round_even((n - 1) * 0.30, 0)),
               greatest(1, round_even((n - 1) * 0.15, 0)), greatest(1, round_even((n - 1) * 0.10, 0)),
               greatest(1, round_even((n - 1) * 0.04, 0)), greatest(1, round_even((n - 1) * 0.01, 0))] AS q
       FROM n WHERE n >= 2),
cut(ProjectID, n, q, step) AS (
  SELECT ProjectID, n, q, 0 FROM q0
  UNION ALL
  SELECT ProjectID, n,
         CASE WHEN list_sum(q) > n - 1 AND list_max(q) > 1
              THEN list_transform(q, lambda x, i: CASE WHEN i = list_position(q, list_max(q)) THEN x - 1 ELSE x END)
              ELSE q END,
         step + 1
  FROM cut WHERE step < 24),
final AS (SELECT ProjectID, n, q FROM cut WHERE step = 24)
SELECT ProjectID, CAST(n AS INTEGER) AS TeamSize, CAST(t AS BIGINT) AS TitleID, CAST(q[t] AS INTEGER) AS Quota
FROM final, range(1, 7) r(t)
