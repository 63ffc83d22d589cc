-- Late arrivals per work month; lag in days to the UTC recording date.
WITH e AS (SELECT DISTINCT ON (ID) * FROM timesheets WHERE Date IS NOT NULL AND RecordedAt IS NOT NULL),
l AS (
  SELECT CAST(date_trunc('month', Date) AS DATE) AS Month,
         date_diff('day', Date, CAST(timezone('UTC', RecordedAt) AS DATE)) AS Lag,
         COALESCE(Hours, 0) AS H
  FROM e)
SELECT Month, COUNT(*) AS Entries,
       COUNT(*) FILTER (WHERE Lag > 7) AS Late,
       COUNT(*) FILTER (WHERE Lag > 30) AS VeryLate,
       CAST(MAX(Lag) AS INTEGER) AS MaxLag,
       CAST(COALESCE(SUM(H) FILTER (WHERE Lag > 7), 0) AS DECIMAL(12,1)) AS LateHours
FROM l GROUP BY Month
