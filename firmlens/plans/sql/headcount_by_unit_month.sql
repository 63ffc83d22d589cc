-- Month-end headcount per unit and title, 2015-01 to 2016-12.
WITH me AS (SELECT last_day(CAST(d AS DATE)) AS MonthEnd FROM range(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(d)),
cov AS (SELECT h.ConsultantID, h.TitleID, h.StartDate, h.ID, me.MonthEnd
        FROM title_history h JOIN me ON h.StartDate <= me.MonthEnd AND (h.EndDate IS NULL OR h.EndDate >= me.MonthEnd)
        WHERE h.ConsultantID IS NOT NULL AND COALESCE(h.EventType NOT IN ('Attrition', 'Layoff'), TRUE)),
pick AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID, MonthEnd ORDER BY StartDate DESC, ID DESC) AS rn FROM cov) WHERE rn = 1)
SELECT c.BusinessUnitID, p.MonthEnd, p.TitleID, COUNT(*) AS Headcount
FROM pick p LEFT JOIN consultants c ON c.ConsultantID = p.ConsultantID
GROUP BY ALL
