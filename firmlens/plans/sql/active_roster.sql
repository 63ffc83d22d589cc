-- Consultants employed in 2016 by their latest history row; fallback to everyone hired by then.
WITH l AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
                 FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL)
  WHERE rn = 1),
main AS (
  SELECT c.ConsultantID, l.TitleID, c.HireYear FROM consultants c JOIN l ON l.ConsultantID = c.ConsultantID
  WHERE l.StartDate <= DATE '2016-12-31' AND (l.EndDate IS NULL OR l.EndDate >= DATE '2016-01-01')
    AND COALESCE(l.EventType NOT IN ('Attrition', 'Layoff'), TRUE)),
started AS (SELECT COUNT(*) AS n FROM title_history h JOIN consultants c ON c.ConsultantID = h.ConsultantID
            WHERE h.StartDate <= DATE '2016-12-31')
SELECT * FROM main WHERE (SELECT n FROM started) > 0
UNION ALL
SELECT ConsultantID, CAST(NULL AS BIGINT) AS TitleID, HireYear FROM consultants
WHERE HireYear <= 2016 AND (SELECT n FROM started) = 0
