-- Promotion readiness of the 2016 roster.
WITH l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
                 FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL)
  WHERE rn = 1),
main AS (
  SELECT c.ConsultantID, l.TitleID, c.HireYear FROM consultants c JOIN l ON l.ConsultantID = c.ConsultantID
  WHERE l.StartDate <= DATE '2016-12-31' AND (l.EndDate IS NULL OR l.EndDate >= DATE '2016-01-01')
    AND COALESCE(l.EventType NOT IN ('Attrition', 'Layoff'), TRUE)),
started AS (SELECT COUNT(*) AS n FROM title_history h JOIN consultants c ON c.ConsultantID = h.ConsultantID
            WHERE h.StartDate <= DATE '2016-12-31'),
roster AS (
  SELECT * FROM main WHERE (SELECT n FROM started) > 0
  UNION ALL
  SELECT ConsultantID, CAST(NULL AS BIGINT) AS TitleID, HireYear FROM consultants
  WHERE HireYear <= 2016 AND (SELECT n FROM started) = 0),
r AS (SELECT * FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL),
cur AS (SELECT ConsultantID, TitleID AS T FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
          FROM r WHERE StartDate <= DATE '2016-01-01') WHERE rn = 1),
s AS (SELECT cur.ConsultantID, cur.T,
             MAX(CASE WHEN r.EventType IN ('Hire', 'Promotion') AND r.StartDate <= DATE '2016-01-01' THEN r.StartDate END) AS entry_start,
             MIN(r.StartDate) AS first_start
      FROM cur JOIN r ON r.ConsultantID = cur.ConsultantID AND r.TitleID IS NOT DISTINCT FROM cur.T
      GROUP BY cur.ConsultantID, cur.T),
yir AS (SELECT ConsultantID, date_diff('day', COALESCE(entry_start, first_start), DATE '2016-01-01') / 365.25 AS YearsInRole FROM s),
j AS (SELECT roster.ConsultantID, roster.TitleID, yir.YearsInRole, CAST(2016 - roster.HireYear AS INTEGER) AS Tenure,
             CASE roster.TitleID WHEN 1 THEN 0.5 WHEN 2 THEN 2.0 WHEN 3 THEN 2.0 WHEN 4 THEN 3.0 WHEN 5 THEN 3.0 END AS mn
      FROM roster JOIN yir ON yir.ConsultantID = roster.ConsultantID)
SELECT ConsultantID, TitleID, YearsInRole, Tenure,
       CAST(CASE WHEN mn IS NULL OR YearsInRole < mn THEN 0.0
            ELSE 0.5 + 0.05 * (TitleID - 1) + least(0.4, 0.1 * (YearsInRole - mn)) + least(0.2, 0.02 * COALESCE(Tenure, 0)) END AS DOUBLE) AS Score
FROM j
