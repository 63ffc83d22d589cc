-- Planned members without a team row on the project, to be added from 2016-12-31.
WITH v AS (SELECT ProjectID, CustomData, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
docs AS (SELECT ProjectID, CustomData, j FROM v WHERE json_type(j) = 'OBJECT'),
planned AS (SELECT DISTINCT d.ProjectID, x AS ConsultantID FROM docs d, unnest(json_extract_string(d.j, '$.team[*]')) u(x)
            WHERE x IS NOT NULL)
SELECT ProjectID, ConsultantID, 'Team Member' AS Role, DATE '2016-12-31' AS StartDate, CAST(NULL AS DATE) AS EndDate
FROM planned p WHERE NOT EXISTS (SELECT 1 FROM project_team t WHERE t.ProjectID = p.ProjectID AND t.ConsultantID = p.ConsultantID)
