-- Reference result in DuckDB SQL, over views named after the tables.
-- E-mail addresses held by two or more persons.
SELECT lower(rtrim(ContactValue)) AS address, count(DISTINCT PersonId) AS persons, count(*) AS contact_rows
FROM contact_method
WHERE lower(rtrim(ContactTypeId)) IN ('peml', 'ateml') AND ContactValue IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT PersonId) >= 2
