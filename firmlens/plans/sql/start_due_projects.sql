-- Not-started projects that start on 2016-12-31 (a month end).
SELECT ProjectID,
       CASE WHEN by_actual OR by_plan THEN 'In Progress' ELSE Status END AS Status,
       CASE WHEN by_actual THEN ActualStartDate WHEN by_plan THEN DATE '2016-12-31' ELSE ActualStartDate END AS ActualStartDate,
       by_actual OR by_plan AS Started
FROM (SELECT *, COALESCE(ActualStartDate <= DATE '2016-12-31', FALSE) AS by_actual,
             COALESCE(PlannedStartDate <= DATE '2016-12-31' AND DATE '2016-12-31' <= PlannedEndDate, FALSE) AS by_plan
      FROM projects WHERE Status = 'Not Started')
