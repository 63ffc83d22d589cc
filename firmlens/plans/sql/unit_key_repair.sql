-- Consultants with unknown or null units moved to unit 1.
SELECT c.ConsultantID, c.BusinessUnitID AS OriginalUnitID,
       CASE WHEN u.BusinessUnitID IS NOT NULL THEN c.BusinessUnitID ELSE 1 END AS BusinessUnitID,
       u.BusinessUnitID IS NULL AS Repaired
FROM consultants c LEFT JOIN (SELECT DISTINCT BusinessUnitID FROM business_units) u ON u.BusinessUnitID = c.BusinessUnitID
