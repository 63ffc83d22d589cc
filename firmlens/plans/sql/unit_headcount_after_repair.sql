-- Consultants per unit after unknown or null units are moved to unit 1.
WITH r AS (SELECT CASE WHEN c.BusinessUnitID IN (SELECT BusinessUnitID FROM business_units) THEN c.BusinessUnitID ELSE 1 END AS u FROM consultants c)
SELECT b.BusinessUnitID, b.BusinessUnitName, CAST((SELECT COUNT(*) FROM r WHERE r.u = b.BusinessUnitID) AS BIGINT) AS Headcount
FROM business_units b
