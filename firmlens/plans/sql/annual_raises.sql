-- Open rows rolled forward to 2018 with truncated 3% raises.
WITH RECURSIVE src AS (
  SELECT * FROM title_history
  WHERE EndDate IS NULL AND COALESCE(EventType NOT IN ('Attrition', 'Layoff'), TRUE)
    AND Salary IS NOT NULL AND StartDate IS NOT NULL AND year(StartDate) < 2018),
chain(SourceID, ConsultantID, TitleID, y, k, Salary) AS (
  SELECT ID, ConsultantID, TitleID, year(StartDate), 0, Salary FROM src
  UNION ALL
  SELECT SourceID, ConsultantID, TitleID, y + 1, k + 1, CAST(floor(Salary * 1.03) AS BIGINT) FROM chain WHERE y < 2018)
SELECT ID AS SourceID, ConsultantID, TitleID, StartDate, make_date(year(StartDate), 12, 31) AS EndDate, EventType, Salary FROM src
UNION ALL
SELECT SourceID, ConsultantID, TitleID, make_date(y, 1, 1) AS StartDate,
       CASE WHEN y = 2018 THEN NULL ELSE make_date(y, 12, 31) END AS EndDate, 'Continuation' AS EventType, Salary
FROM chain WHERE k > 0
