-- Reference result in DuckDB SQL, over views named after the tables.
-- Active phone values per person, sorted and joined by ', '.
SELECT PersonId, string_agg(ContactValue, ', ' ORDER BY ContactValue) AS phones, count(ContactValue) AS phone_count
FROM contact_method
WHERE ActiveFlag AND lower(rtrim(ContactTypeId)) IN ('hmfon', 'wkfon', 'clfon', 'ofon')
GROUP BY PersonId
