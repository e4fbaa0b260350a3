-- Reference result in DuckDB SQL, over views named after the tables.
-- Each membership's undeleted role with the smallest id.
SELECT memberId, PersonObjectRoleId, PersonId, RoleId, MappedObjectId, DateCreated
FROM (SELECT *, row_number() OVER (PARTITION BY memberId ORDER BY PersonObjectRoleId) AS k
      FROM person_object_role WHERE DeletedFlag = false)
WHERE k = 1
