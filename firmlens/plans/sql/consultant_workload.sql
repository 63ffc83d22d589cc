-- Assignment count from add/remove events up to 2016-12-31, floored at zero.
WITH RECURSIVE ev AS (
  SELECT ConsultantID, StartDate AS day, 0 AS kind, ID, 1 AS delta FROM project_team
  WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL AND StartDate <= DATE '2016-12-31'
  UNION ALL
  SELECT ConsultantID, EndDate, 1, ID, -1 FROM project_team
  WHERE ConsultantID IS NOT NULL AND EndDate IS NOT NULL AND EndDate <= DATE '2016-12-31'),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY day, kind, ID) AS k FROM ev),
walk(ConsultantID, k, load, day) AS (
  SELECT ConsultantID, k, greatest(0, delta), day FROM o WHERE k = 1
  UNION ALL
  SELECT o.ConsultantID, o.k, greatest(0, w.load + o.delta), o.day FROM walk w JOIN o ON o.ConsultantID = w.ConsultantID AND o.k = w.k + 1)
SELECT ConsultantID, CAST(arg_max(load, k) AS INTEGER) AS ActiveProjects, MAX(day) AS LastEventDate FROM walk GROUP BY ConsultantID
