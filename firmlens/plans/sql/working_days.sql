-- Weekdays of each deliverable's planned period.
SELECT d.DeliverableID, CAST(g.day AS DATE) AS Date
FROM deliverables d, LATERAL (SELECT range AS day FROM range(d.PlannedStartDate, d.DueDate + INTERVAL 1 DAY, INTERVAL 1 DAY)) g
WHERE d.PlannedStartDate IS NOT NULL AND d.DueDate IS NOT NULL AND d.DueDate >= d.PlannedStartDate AND isodow(g.day) <= 5
