-- Runs of days of 2015 and 2016 on which a person is employed but on no project, found day by day.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d)),
employed AS (SELECT DISTINCT ConsultantID, day FROM title_history JOIN days ON day BETWEEN StartDate AND COALESCE(EndDate, DATE '2016-12-31')
             WHERE ConsultantID IS NOT NULL),
assigned AS (SELECT DISTINCT ConsultantID, day FROM project_team JOIN days ON day BETWEEN StartDate AND COALESCE(EndDate, DATE '2016-12-31')),
idle AS (SELECT ConsultantID, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY day) AS INTEGER) AS run
         FROM employed ANTI JOIN assigned USING (ConsultantID, day)),
runs AS (SELECT ConsultantID, MIN(day) AS s, MAX(day) AS e, CAST(COUNT(*) AS INTEGER) AS n FROM idle GROUP BY ConsultantID, run)
SELECT ConsultantID, s AS StartDate, e AS EndDate, n AS Days,
       (SELECT h.TitleID FROM title_history h WHERE h.ConsultantID = runs.ConsultantID AND h.StartDate <= runs.s
        ORDER BY h.StartDate DESC, h.ID DESC LIMIT 1) AS TitleID
FROM runs
