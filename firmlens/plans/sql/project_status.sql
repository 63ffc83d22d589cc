-- Project status as of 2016-12-31 from deliverable status weighted by the plan (or planned hours).
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE Date <= DATE '2016-12-31' AND Hours IS NOT NULL),
daily AS (SELECT DeliverableID, Date, SUM(Hours) AS h FROM e GROUP BY ALL),
run AS (SELECT daily.*, SUM(h) OVER (PARTITION BY DeliverableID ORDER BY Date) AS cum FROM daily),
dsa AS (SELECT d.DeliverableID, d.PlannedHours AS P,
               COALESCE((SELECT SUM(h) FROM daily x WHERE x.DeliverableID = d.DeliverableID), 0) AS A,
               (SELECT MIN(Date) FROM run x WHERE x.DeliverableID = d.DeliverableID AND x.cum >= d.PlannedHours) AS reached
        FROM deliverables d),
ds AS (SELECT DeliverableID, A AS ActualHours,
              CASE WHEN P IS NOT NULL AND A >= P THEN 'Completed' WHEN A > 0 THEN 'In Progress' ELSE 'Not Started' END AS Status,
              CASE WHEN P IS NOT NULL AND A >= P THEN 100 WHEN A > 0 THEN CASE WHEN P IS NULL OR P = 0 THEN NULL ELSE least(99, floor(100 * A / P)) END ELSE 0 END AS Progress,
              CASE WHEN P IS NOT NULL AND A >= P THEN reached END AS SubmissionDate
       FROM dsa),
v AS (SELECT ProjectID, CustomData, CASE WHEN json_valid(CustomData) THEN CAST(CustomData AS JSON) END AS j FROM project_plans),
docs AS (SELECT ProjectID, CustomData, j FROM v WHERE json_type(j) = 'OBJECT'),
plan_w AS (SELECT d.ProjectID, TRY_CAST(k AS BIGINT) AS DeliverableID,
                  TRY_CAST(d.j->'$.deliverables'->k->>'$.target_hours' AS DOUBLE) / TRY_CAST(d.j->>'$.target_hours' AS DOUBLE) AS w
           FROM docs d, unnest(json_keys(d.j, '$.deliverables')) u(k) WHERE TRY_CAST(d.j->>'$.target_hours' AS DOUBLE) > 0),
usable AS (SELECT DISTINCT ProjectID FROM plan_w),
fb AS (SELECT ProjectID, DeliverableID, CAST(PlannedHours AS DOUBLE) / NULLIF(SUM(PlannedHours) OVER (PARTITION BY ProjectID), 0) AS w
       FROM deliverables d WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.ProjectID = d.ProjectID)),
allw AS (SELECT * FROM plan_w UNION ALL SELECT * FROM fb),
per AS (SELECT w.ProjectID, SUM(COALESCE(ds.ActualHours, 0)) AS hrs, SUM(COALESCE(ds.Progress, 0) * COALESCE(w.w, 0)) AS wp,
               bool_and(COALESCE(ds.Status = 'Completed', FALSE)) AS alldone, MAX(ds.SubmissionDate) AS last_sub
        FROM allw w LEFT JOIN ds ON ds.DeliverableID = w.DeliverableID GROUP BY w.ProjectID),
x AS (SELECT p.ProjectID, p.Status AS old, p.Progress AS old_p, p.ActualHours AS old_h, p.ActualEndDate AS old_e, p.ActualStartDate AS s,
             COALESCE(per.hrs, 0) AS hrs, CAST(least(99, floor(COALESCE(per.wp, 0))) AS INTEGER) AS prog,
             COALESCE(per.alldone, FALSE) AS alldone, per.last_sub
      FROM projects p LEFT JOIN per ON per.ProjectID = p.ProjectID),
y AS (SELECT *, old IN ('Completed', 'Cancelled') AS kept, s IS NULL OR s > DATE '2016-12-31' AS unstarted,
             hrs = 0 AND DATE '2016-12-31' - s > 120 AS cancelled, alldone OR prog >= 99 AS done FROM x)
SELECT ProjectID,
       CASE WHEN kept THEN old WHEN unstarted THEN 'Not Started' WHEN cancelled THEN 'Cancelled' WHEN done THEN 'Completed' ELSE 'In Progress' END AS Status,
       CAST(CASE WHEN kept THEN old_p WHEN unstarted THEN 0 WHEN cancelled THEN prog WHEN done THEN 100 ELSE prog END AS INTEGER) AS Progress,
       CAST(CASE WHEN kept THEN old_h WHEN unstarted THEN 0 ELSE hrs END AS DECIMAL(12,1)) AS ActualHours,
       CASE WHEN kept THEN old_e WHEN unstarted THEN NULL WHEN cancelled THEN CAST(s + 121 AS DATE) WHEN done THEN COALESCE(last_sub, DATE '2016-12-31') END AS ActualEndDate
FROM y
