-- Reference result in DuckDB SQL, over views named after the tables.
-- Seasons whose forms carry several program ids, NULL counting as one.
SELECT r.seasonId,
       count(DISTINCT r.programId) + max(CASE WHEN r.programId IS NULL THEN 1 ELSE 0 END) AS program_values,
       count(*) AS forms,
       count(*) FILTER (WHERE r.programId = s.programId) AS own_program_forms
FROM registration r LEFT JOIN season s ON s.SeasonId = r.seasonId
WHERE r.seasonId IS NOT NULL
GROUP BY r.seasonId
HAVING count(DISTINCT r.programId) + max(CASE WHEN r.programId IS NULL THEN 1 ELSE 0 END) >= 2
