-- Month ends spanning planned starts; each unit from 30 days before its first project.
WITH b AS (SELECT last_day(MIN(PlannedStartDate)) AS f, last_day(MAX(PlannedStartDate)) AS l FROM projects),
m AS (SELECT last_day(CAST(d AS DATE)) AS MonthEnd, CAST(ROW_NUMBER() OVER (ORDER BY d) - 1 AS INTEGER) AS MonthIndex
      FROM b, range(CAST(date_trunc('month', b.f) AS DATE), b.l + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
u AS (SELECT UnitID, MIN(PlannedStartDate) - 30 AS us FROM projects WHERE UnitID IS NOT NULL AND PlannedStartDate IS NOT NULL GROUP BY UnitID),
x AS (SELECT u.UnitID AS BusinessUnitID, m.MonthEnd, m.MonthIndex FROM u JOIN m ON m.MonthEnd >= u.us)
SELECT BusinessUnitID, MonthEnd, MonthIndex, MonthEnd = MIN(MonthEnd) OVER (PARTITION BY BusinessUnitID) AS FirstMonth FROM x
