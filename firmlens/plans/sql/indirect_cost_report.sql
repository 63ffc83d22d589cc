-- Monthly indirect labour and other costs per unit: 2x load in the first month, then half carried over; a month's factor is not carried.
WITH RECURSIVE calendar AS (
WITH b AS (SELECT last_day(MIN(PlannedStartDate)) AS f, last_day(MAX(PlannedStartDate)) AS l FROM projects),
m AS (SELECT last_day(CAST(d AS DATE)) AS MonthEnd, CAST(ROW_NUMBER() OVER (ORDER BY d) - 1 AS INTEGER) AS MonthIndex
      FROM b, range(CAST(date_trunc('month', b.f) AS DATE), b.l + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d)),
u AS (SELECT UnitID, MIN(PlannedStartDate) - 30 AS us FROM projects WHERE UnitID IS NOT NULL AND PlannedStartDate IS NOT NULL GROUP BY UnitID),
x AS (SELECT u.UnitID AS BusinessUnitID, m.MonthEnd, m.MonthIndex FROM u JOIN m ON m.MonthEnd >= u.us)
SELECT BusinessUnitID, MonthEnd, MonthIndex, MonthEnd = MIN(MonthEnd) OVER (PARTITION BY BusinessUnitID) AS FirstMonth FROM x
),
c AS (SELECT BusinessUnitID, last_day(Date) AS MonthEnd, arg_max(LaborCost, UnitCostID) AS l, arg_max(OtherCost, UnitCostID) AS o,
             arg_max(InflationChange, UnitCostID) AS g, arg_max(CostFactor, UnitCostID) AS f
      FROM unit_costs WHERE BusinessUnitID IS NOT NULL AND Date IS NOT NULL GROUP BY ALL),
k AS (SELECT BusinessUnitID, MonthEnd, MonthIndex, FirstMonth, COALESCE(CAST(f AS DOUBLE), 1.0) AS f,
             COALESCE(CAST(LAST_VALUE(l IGNORE NULLS) OVER w AS DOUBLE), 125000.0) AS l,
             COALESCE(CAST(LAST_VALUE(o IGNORE NULLS) OVER w AS DOUBLE), 30000.0) AS o,
             1.005 + COALESCE(CAST(SUM(g) OVER w AS DOUBLE), 0.0) AS rate
      FROM calendar FULL JOIN c USING (BusinessUnitID, MonthEnd)
      WINDOW w AS (PARTITION BY BusinessUnitID ORDER BY MonthEnd ROWS UNBOUNDED PRECEDING)),
x AS (SELECT BusinessUnitID, MonthEnd, FirstMonth, f, ROW_NUMBER() OVER (PARTITION BY BusinessUnitID ORDER BY MonthEnd) AS k,
             greatest(0.0, l * rate * m) * season AS xl, greatest(0.0, o * rate * m) * season AS xo
      FROM (SELECT *, COALESCE(CASE BusinessUnitID WHEN 1 THEN 1.0 WHEN 2 THEN 0.7 WHEN 3 THEN 1.2 WHEN 4 THEN 0.8 END, 1.0) AS m,
                   1.0 + 0.05 * sin(pi() * MonthIndex / 12.0) AS season
            FROM k WHERE MonthIndex IS NOT NULL)),
y(BusinessUnitID, MonthEnd, k, f, yl, yo) AS (
  SELECT BusinessUnitID, MonthEnd, k, f, CASE WHEN FirstMonth THEN 2.0 * xl ELSE xl + 0.5 * 0.0 END, CASE WHEN FirstMonth THEN 2.0 * xo ELSE xo + 0.5 * 0.0 END
  FROM x WHERE k = 1
  UNION ALL
  SELECT x.BusinessUnitID, x.MonthEnd, x.k, x.f,
         CASE WHEN x.FirstMonth THEN 2.0 * x.xl ELSE x.xl + 0.5 * y.yl END,
         CASE WHEN x.FirstMonth THEN 2.0 * x.xo ELSE x.xo + 0.5 * y.yo END
  FROM y JOIN x ON x.BusinessUnitID = y.BusinessUnitID AND x.k = y.k + 1)
SELECT strftime(MonthEnd, '%b-%y') AS "Month", BusinessUnitID AS "Business Unit ID",
       CAST(round(yl * f, 2) AS DECIMAL(18,2)) AS "Non-proj Labor Costs",
       CAST(round(yo * f, 2) AS DECIMAL(18,2)) AS "Other Expense Costs",
       CAST(round(yl * f, 2) AS DECIMAL(18,2)) + CAST(round(yo * f, 2) AS DECIMAL(18,2)) AS "Total Indirect Costs"
FROM y
