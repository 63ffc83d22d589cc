-- Yearly hires, promotions, leavers and running headcount.
WITH h AS (SELECT year(StartDate) AS Year, COUNT(DISTINCT ConsultantID) AS Hires FROM title_history
           WHERE EventType = 'Hire' AND StartDate IS NOT NULL GROUP BY 1),
p AS (SELECT Year, COUNT(*) AS Promotions FROM (
        SELECT DISTINCT year(StartDate) AS Year, ConsultantID, StartDate FROM title_history
        WHERE EventType = 'Promotion' AND StartDate IS NOT NULL AND ConsultantID IS NOT NULL) GROUP BY 1),
l AS (SELECT year(EndDate) AS Year, COUNT(DISTINCT ConsultantID) AS Leavers FROM title_history
      WHERE EventType IN ('Attrition', 'Layoff') AND EndDate IS NOT NULL GROUP BY 1),
u AS (SELECT Year FROM h UNION SELECT Year FROM p UNION SELECT Year FROM l),
y AS (SELECT CAST(range AS INTEGER) AS Year FROM range((SELECT MIN(Year) FROM u), (SELECT MAX(Year) FROM u) + 1)),
t AS (SELECT y.Year, COALESCE(h.Hires, 0) AS Hires, COALESCE(p.Promotions, 0) AS Promotions, COALESCE(l.Leavers, 0) AS Leavers
      FROM y LEFT JOIN h ON h.Year = y.Year LEFT JOIN p ON p.Year = y.Year LEFT JOIN l ON l.Year = y.Year)
SELECT Year, Hires, Promotions, Leavers,
       CAST(SUM(Hires - Leavers) OVER (ORDER BY Year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS Headcount
FROM t
