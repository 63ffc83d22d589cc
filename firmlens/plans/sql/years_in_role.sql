-- Years in the current title on 2016-01-01, from the hire or promotion into it.
WITH r AS (SELECT * FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate IS NOT NULL),
cur AS (SELECT ConsultantID, TitleID AS T FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
          FROM r WHERE StartDate <= DATE '2016-01-01') WHERE rn = 1),
s AS (SELECT cur.ConsultantID, cur.T,
             MAX(CASE WHEN r.EventType IN ('Hire', 'Promotion') AND r.StartDate <= DATE '2016-01-01' THEN r.StartDate END) AS entry_start,
             MIN(r.StartDate) AS first_start
      FROM cur JOIN r ON r.ConsultantID = cur.ConsultantID AND r.TitleID IS NOT DISTINCT FROM cur.T
      GROUP BY cur.ConsultantID, cur.T)
SELECT ConsultantID, T AS TitleID, COALESCE(entry_start, first_start) AS RoleStart,
       date_diff('day', COALESCE(entry_start, first_start), DATE '2016-01-01') / 365.25 AS YearsInRole
FROM s
