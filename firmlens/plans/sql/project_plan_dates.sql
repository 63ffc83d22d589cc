-- Planned end (21 x months weekdays after start), hours and team band per project.
WITH s AS (SELECT ProjectID, CAST(json_extract(CustomData, '$.target_team_size') AS VARCHAR) AS raw
           FROM project_plans WHERE json_valid(CustomData) AND json_type(CustomData) = 'OBJECT'),
p AS (SELECT p.ProjectID, p.PlannedStartDate AS s,
             CAST(1 + p.ProjectID % 12 AS INTEGER) AS m,
             CAST(COALESCE(CASE WHEN regexp_full_match(s.raw, '-?[0-9]+') THEN TRY_CAST(s.raw AS INTEGER) END, 5 + p.ProjectID % 11) AS INTEGER) AS t,
             isodow(p.PlannedStartDate) - 1 AS wd
      FROM projects p LEFT JOIN s ON s.ProjectID = p.ProjectID WHERE p.PlannedStartDate IS NOT NULL),
e AS (SELECT *, CAST(s + CAST(21 * m + 2 * ((least(wd, 4) + 21 * m) // 5) - (wd - least(wd, 4)) AS INTEGER) AS DATE) AS PlanEnd FROM p),
h AS (SELECT *, CAST(((PlanEnd - s) * 5 + 6) // 7 * t * 6 AS BIGINT) AS PlanHours FROM e)
SELECT ProjectID, m AS Months, t AS TeamSize, PlanEnd, PlanHours,
       CAST(round_even(PlanHours * 1.1, 0) AS BIGINT) AS TargetHours,
       CASE WHEN m <= 3 THEN 5 WHEN m <= 6 THEN 10 ELSE 12 END AS BandMin,
       CASE WHEN m <= 3 THEN 7 WHEN m <= 6 THEN 12 ELSE 15 END AS BandMax
FROM h
