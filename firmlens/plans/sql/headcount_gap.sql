-- Target title pyramid for 20% growth and vacancies against the 2016 roster.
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
c AS (SELECT COUNT(*) AS h, COUNT(*) FILTER (WHERE TitleID = 1) AS h1, COUNT(*) FILTER (WHERE TitleID = 2) AS h2,
             COUNT(*) FILTER (WHERE TitleID = 3) AS h3, COUNT(*) FILTER (WHERE TitleID = 4) AS h4,
             COUNT(*) FILTER (WHERE TitleID = 5) AS h5, COUNT(*) FILTER (WHERE TitleID = 6) AS h6 FROM roster),
s AS (SELECT *, CAST(floor(h * 1.2) AS BIGINT) AS n,
             greatest(1, floor(n * 0.25)) AS a1, greatest(1, floor(n * 0.30)) AS a2, greatest(1, floor(n * 0.25)) AS a3,
             greatest(1, floor(n * 0.12)) AS a4, greatest(1, floor(n * 0.06)) AS a5, greatest(1, floor(n * 0.02)) AS a6,
             a1 AS b1, greatest(a2, floor(0.3 * b1)) AS b2, greatest(a3, floor(0.3 * b2)) AS b3,
             greatest(a4, floor(0.3 * b3)) AS b4, greatest(a5, floor(0.3 * b4)) AS b5, greatest(a6, floor(0.3 * b5)) AS b6,
             b1 AS c1, b2 + floor(0.1 * c1) AS c2, b3 + floor(0.1 * c2) AS c3, b4 + floor(0.1 * c3) AS c4,
             b5 + floor(0.1 * c4) AS c5, b6 + floor(0.1 * c5) AS c6 FROM c),
u AS (SELECT 1 AS t, c1 AS slots, h1 AS hc FROM s UNION ALL SELECT 2, c2, h2 FROM s UNION ALL SELECT 3, c3, h3 FROM s
      UNION ALL SELECT 4, c4, h4 FROM s UNION ALL SELECT 5, c5, h5 FROM s UNION ALL SELECT 6, c6, h6 FROM s)
SELECT CAST(t AS BIGINT) AS TitleID, CAST(slots AS BIGINT) AS Slots, CAST(hc AS BIGINT) AS Headcount,
       CAST(greatest(0, slots - hc) AS BIGINT) AS Vacancies FROM u
