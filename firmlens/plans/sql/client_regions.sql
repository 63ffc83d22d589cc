-- Region of each client from its location's state.
SELECT c.ClientID, c.LocationID, l.State,
       CAST(CASE lower(regexp_replace(l.State, '^\s+|\s+$', '', 'g'))
         WHEN 'aldmoor' THEN 1 WHEN 'brennick' THEN 1 WHEN 'carrow' THEN 1 WHEN 'dunmere' THEN 1 WHEN 'eastvale' THEN 1
         WHEN 'fenwick' THEN 1 WHEN 'glenhollow' THEN 1 WHEN 'harrowgate' THEN 1
         WHEN 'isleta' THEN 2 WHEN 'jacaranda' THEN 2 WHEN 'kestrel bay' THEN 2
         WHEN 'lorvik' THEN 3 WHEN 'maredun' THEN 3 WHEN 'noventa' THEN 3 WHEN 'quessel' THEN 3 WHEN 'rhavon' THEN 3 WHEN 'sellmoor' THEN 3
         WHEN 'tamsin' THEN 4 WHEN 'ulvaro' THEN 4 WHEN 'veshan' THEN 4 END AS BIGINT) AS BusinessUnitID
FROM client_accounts c LEFT JOIN locations l ON l.LocationID = c.LocationID
