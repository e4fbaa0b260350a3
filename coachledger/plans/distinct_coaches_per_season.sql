-- Reference result in DuckDB SQL, over views named after the tables.
-- Coach rows per season next to distinct members and persons.
SELECT s.SeasonId, count(*) AS coach_rows, count(DISTINCT r.memberId) AS distinct_members, count(DISTINCT r.PersonId) AS distinct_persons
FROM person_object_role r
JOIN division d ON d.DivisionId = r.MappedObjectId
JOIN season s ON s.SeasonId = d.SeasonId
WHERE lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false
GROUP BY s.SeasonId
