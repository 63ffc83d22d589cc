-- Availability ranking on 2016-06-30.
WITH t AS (SELECT ConsultantID, TitleID, StartDate AS TitleStart FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY ConsultantID ORDER BY StartDate DESC, ID DESC) AS rn
        FROM title_history WHERE ConsultantID IS NOT NULL AND StartDate <= DATE '2016-06-30') WHERE rn = 1),
a AS (SELECT ConsultantID,
             COUNT(DISTINCT CASE WHEN EndDate IS NULL OR EndDate >= DATE '2016-06-30' THEN ProjectID END) AS ac,
             MAX(EndDate) AS last_end
      FROM project_team
      WHERE ConsultantID IS NOT NULL AND StartDate <= DATE '2016-06-30' AND (EndDate IS NULL OR EndDate >= DATE '2016-06-30' - 60)
      GROUP BY ConsultantID),
p AS (SELECT c.ConsultantID, t.TitleID, COALESCE(a.ac, 0) AS ActiveCount, COALESCE(a.last_end, t.TitleStart) AS LastProjectDate
      FROM consultants c LEFT JOIN t ON t.ConsultantID = c.ConsultantID LEFT JOIN a ON a.ConsultantID = c.ConsultantID
      WHERE c.HireYear <= 2016),
avail AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY ActiveCount, LastProjectDate NULLS FIRST, ConsultantID) AS INTEGER) AS Rank FROM p)
SELECT ConsultantID, TitleID, ActiveCount, LastProjectDate, Rank FROM avail
