-- Mean years since hire per title held on 2016-01-01; 5.0 for titles nobody holds.
WITH t AS (SELECT ConsultantID, TitleID FROM (
             SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
             FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate <= DATE '2016-01-01') WHERE rn = 1),
s AS (SELECT t.TitleID, COUNT(*) AS n, AVG(2016 - c.HireYear) AS a
      FROM t JOIN consultants c ON c.ConsultantID = t.ConsultantID WHERE c.HireYear IS NOT NULL GROUP BY t.TitleID)
SELECT x.TitleID, COALESCE(s.n, 0) AS Consultants, CAST(COALESCE(s.a, 5.0) AS DOUBLE) AS AvgYears
FROM (SELECT CAST(range AS BIGINT) AS TitleID FROM range(1, 7)) x LEFT JOIN s ON s.TitleID = x.TitleID
