-- Staff share minus 2016 project share per unit; the largest gap is chosen.
WITH s AS (SELECT u.BusinessUnitID, (SELECT COUNT(*) FROM consultants c WHERE c.BusinessUnitID = u.BusinessUnitID) AS staff,
                  (SELECT COUNT(*) FROM projects p WHERE p.UnitID = u.BusinessUnitID AND year(p.PlannedStartDate) = 2016) AS prj
           FROM business_units u),
g AS (SELECT BusinessUnitID,
             CASE WHEN SUM(staff) OVER () = 0 THEN NULL ELSE CAST(staff AS DOUBLE) / SUM(staff) OVER () END AS StaffShare,
             CAST(prj AS DOUBLE) / (SUM(prj) OVER () + 1) AS ProjectShare FROM s)
SELECT BusinessUnitID, StaffShare, ProjectShare, StaffShare - ProjectShare AS Gap,
       ROW_NUMBER() OVER (ORDER BY StaffShare - ProjectShare DESC NULLS LAST, BusinessUnitID) = 1 AS Chosen
FROM g
