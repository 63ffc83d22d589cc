-- Open projects inside their planned window on 2016-06-30.
SELECT ProjectID, Status, PlannedStartDate, PlannedEndDate FROM projects
WHERE Status IN ('Not Started', 'In Progress') AND PlannedStartDate <= DATE '2016-06-30' AND DATE '2016-06-30' <= PlannedEndDate
