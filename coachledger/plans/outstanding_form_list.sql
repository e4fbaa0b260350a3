-- Reference result in DuckDB SQL, over views named after the tables.
-- Week-created forms still outstanding, one row per form and track, with the member's name.
WITH items AS (
  SELECT id, 'reg' AS track, seasonId, programId, memberId, registrationStatus AS status FROM registration
  WHERE active AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AND submittedDate IS NULL AND registrationStatus IS NOT NULL
    AND lower(rtrim(registrationStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')
  UNION ALL
  SELECT id, 'bgc', seasonId, programId, memberId, bgcStatus FROM registration
  WHERE bgcActive AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AND bgcSubmittedDate IS NULL AND bgcStatus IS NOT NULL
    AND lower(rtrim(bgcStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')
)
SELECT i.id, i.track, i.seasonId, i.programId, i.memberId, p.FirstName, p.LastName, p.LoginUserName, i.status
FROM items i LEFT JOIN org_member om ON om.OrgMemberId = i.memberId LEFT JOIN person p ON p.PersonId = om.PersonId
