-- Month ends with more concurrent projects than the title allows.
WITH me AS (SELECT last_day(CAST(d AS DATE)) AS MonthEnd FROM range(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(d)),
act AS (SELECT t.ConsultantID, me.MonthEnd, COUNT(DISTINCT t.ProjectID) AS ActiveProjects
        FROM project_team t JOIN me ON t.StartDate <= me.MonthEnd AND (t.EndDate IS NULL OR t.EndDate >= me.MonthEnd)
        WHERE t.ConsultantID IS NOT NULL GROUP BY ALL),
tt AS (SELECT ConsultantID, MonthEnd, TitleID FROM (
         SELECT h.ConsultantID, me.MonthEnd, h.TitleID, ROW_NUMBER() OVER (PARTITION BY h.ConsultantID, me.MonthEnd ORDER BY h.StartDate DESC, h.ID DESC) AS rn
         FROM title_history h JOIN me ON h.StartDate <= me.MonthEnd WHERE h.ConsultantID IS NOT NULL) WHERE rn = 1)
SELECT a.ConsultantID, a.MonthEnd, tt.TitleID, CAST(tt.TitleID AS INTEGER) AS "Limit", a.ActiveProjects
FROM act a JOIN tt ON tt.ConsultantID = a.ConsultantID AND tt.MonthEnd = a.MonthEnd
WHERE a.ActiveProjects > tt.TitleID
