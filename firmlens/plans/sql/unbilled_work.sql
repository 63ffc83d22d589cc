-- Fixed-price work earned against invoiced at each month end of 2015 and 2016; cents are rounded half-up in whole numbers.
WITH ends AS (SELECT last_day(CAST(d AS DATE)) AS MonthEnd FROM range(DATE '2015-01-01', DATE '2017-01-01', INTERVAL 1 MONTH) t(d)),
e AS (SELECT DISTINCT ON (ID) ID, DeliverableID, Date, COALESCE(Hours, 0) AS h FROM timesheets WHERE Date IS NOT NULL),
d AS (SELECT d.* FROM deliverables d JOIN projects p USING (ProjectID) WHERE p.Type = 'Fixed' AND d.Price IS NOT NULL),
m AS (SELECT DeliverableID, last_day(Date) AS m, SUM(h) AS h FROM e GROUP BY ALL),
s AS (SELECT d.*, MonthEnd, (SELECT COALESCE(SUM(m.h), 0) FROM m WHERE m.DeliverableID = d.DeliverableID AND m.m <= MonthEnd) AS h FROM d, ends),
x AS (SELECT ProjectID, MonthEnd,
             CASE WHEN SubmissionDate <= MonthEnd THEN Price
                  WHEN COALESCE(PlannedHours, 0) = 0 THEN 0
                  ELSE least(Price, CAST((2 * CAST(Price * 100 AS HUGEINT) * CAST(h * 10 AS HUGEINT) + CAST(PlannedHours * 10 AS HUGEINT))
                                         // (2 * CAST(PlannedHours * 10 AS HUGEINT)) AS DECIMAL(18,0)) / 100) END AS e,
             CASE WHEN InvoicedDate <= MonthEnd THEN Price ELSE 0 END AS i
      FROM s)
SELECT ProjectID, MonthEnd, CAST(SUM(CAST(e AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS Earned, CAST(SUM(i) AS DECIMAL(18,2)) AS Invoiced,
       CAST(SUM(CAST(e AS DECIMAL(18,2))) - SUM(i) AS DECIMAL(18,2)) AS Balance
FROM x GROUP BY ProjectID, MonthEnd HAVING SUM(CAST(e AS DECIMAL(18,2))) <> SUM(i)
