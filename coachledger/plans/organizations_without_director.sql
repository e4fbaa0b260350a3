-- Reference result in DuckDB SQL, over views named after the tables.
-- Organizations with live subscribed seasons and no undeleted director.
SELECT o.OrgId, o.OrgName, count(DISTINCT s.SeasonId) AS live_seasons
FROM season s
JOIN program p ON p.id = s.programId
JOIN organization o ON o.OrgId = p.orgId
WHERE s.DefaultEndDate >= TIMESTAMP '2026-01-12 11:00:00'
  AND EXISTS (SELECT 1 FROM program_subscription ps WHERE ps.programId = p.id AND ps.isActive)
  AND NOT EXISTS (SELECT 1 FROM person_object_role r
                  WHERE lower(rtrim(r.RoleId)) = 'od' AND r.DeletedFlag = false AND r.MappedObjectId = o.OrgId)
GROUP BY o.OrgId, o.OrgName
