-- Headcount compounded by 20% then 10%, projects = ceil(H/2) spread over months.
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
h AS (SELECT CAST(floor(COUNT(*) * 1.20) AS BIGINT) AS h17 FROM roster),
y AS (SELECT 2017 AS Year, h17 AS hc FROM h UNION ALL SELECT 2018, CAST(floor(h17 * 1.10) AS BIGINT) FROM h),
p AS (SELECT Year, hc, CAST(ceil(hc / 2) AS BIGINT) AS yp FROM y),
m AS (SELECT p.*, CAST(g.range AS INTEGER) AS Month FROM p, range(1, 13) g)
SELECT CAST(Year AS INTEGER) AS Year, Month, hc AS Headcount, yp AS YearProjects,
       CAST(yp // 12 + CASE WHEN Month BETWEEN 4 AND 11
                             THEN (yp % 12) // 8 + CASE WHEN Month - 4 < (yp % 12) % 8 THEN 1 ELSE 0 END ELSE 0 END AS BIGINT) AS MonthProjects
FROM m
