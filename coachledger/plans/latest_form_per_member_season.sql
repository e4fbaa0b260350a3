-- Reference result in DuckDB SQL, over views named after the tables.
-- Newest version per member and season with the version count.
SELECT memberId, seasonId, id, lastModifiedDate, active, registrationStatus, bgcActive, bgcStatus, versions
FROM (SELECT *, count(*) OVER (PARTITION BY memberId, seasonId) AS versions FROM (SELECT *, row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) AS rn
  FROM registration))
WHERE rn = 1
