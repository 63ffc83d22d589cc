-- Year each listed unit opens once cumulative hires reach its threshold, one unit a year in order.
WITH RECURSIVE yc AS (SELECT HireYear AS y, COUNT(*) AS n FROM consultants WHERE HireYear IS NOT NULL GROUP BY 1),
ys AS (SELECT CAST(g.range AS INTEGER) AS y, SUM(COALESCE(yc.n, 0)) OVER (ORDER BY g.range) AS c
       FROM range((SELECT MIN(y) FROM yc), (SELECT MAX(y) FROM yc) + 1) g LEFT JOIN yc ON yc.y = g.range),
fold(y, o3, o4, o2) AS (
  SELECT (SELECT MIN(y) FROM ys) - 1, CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)
  WHERE EXISTS (SELECT 1 FROM ys)
  UNION ALL
  SELECT f.y + 1,
         CASE WHEN f.o3 IS NULL AND 400 <= ys.c THEN f.y + 1 ELSE f.o3 END,
         CASE WHEN f.o4 IS NULL AND NOT (f.o3 IS NULL AND 400 <= ys.c) AND 800 <= ys.c THEN f.y + 1 ELSE f.o4 END,
         CASE WHEN f.o2 IS NULL AND NOT (f.o3 IS NULL AND 400 <= ys.c) AND NOT (f.o4 IS NULL AND 800 <= ys.c) AND 200 <= ys.c
              THEN f.y + 1 ELSE f.o2 END
  FROM fold f JOIN ys ON ys.y = f.y + 1),
last AS (SELECT * FROM fold ORDER BY y DESC LIMIT 1)
SELECT CAST(u AS BIGINT) AS BusinessUnitID, CAST(th AS BIGINT) AS Threshold,
       CASE u WHEN 3 THEN (SELECT o3 FROM last) WHEN 4 THEN (SELECT o4 FROM last) ELSE (SELECT o2 FROM last) END AS OpenYear
FROM (VALUES (3, 400), (4, 800), (2, 200)) v(u, th)
