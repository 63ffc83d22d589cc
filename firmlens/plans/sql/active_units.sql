-- Units with at least one consultant hired by 2015.
SELECT BusinessUnitID, BusinessUnitName FROM business_units u
WHERE EXISTS (SELECT 1 FROM consultants c WHERE c.BusinessUnitID = u.BusinessUnitID AND c.HireYear <= 2015)
