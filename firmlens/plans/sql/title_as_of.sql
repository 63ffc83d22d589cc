-- History row in force on 2016-06-30 per consultant (latest start, ties to larger ID).
SELECT ConsultantID, ID AS HistoryID, TitleID, EventType, Salary, StartDate, EndDate
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
      FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate <= DATE '2016-06-30')
WHERE rn = 1
