-- Pairs of one person's non-marker history rows whose periods share a day.
WITH r AS (SELECT * FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL
             AND COALESCE(EventType NOT IN ('Attrition', 'Layoff'), TRUE) AND (EndDate IS NULL OR EndDate >= StartDate))
SELECT a.ConsultantID, a.ID AS FirstID, b.ID AS SecondID, greatest(a.StartDate, b.StartDate) AS OverlapStart,
       CASE WHEN a.EndDate IS NULL THEN b.EndDate WHEN b.EndDate IS NULL THEN a.EndDate ELSE least(a.EndDate, b.EndDate) END AS OverlapEnd
FROM r a JOIN r b ON a.ConsultantID = b.ConsultantID AND a.ID < b.ID
WHERE greatest(a.StartDate, b.StartDate) <= COALESCE(least(a.EndDate, b.EndDate), a.EndDate, b.EndDate, DATE '9999-12-31')
