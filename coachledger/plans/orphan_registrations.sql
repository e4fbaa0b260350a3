-- Reference result in DuckDB SQL, over views named after the tables.
-- Forms with an unresolved program, season, member, person or organization.
WITH f AS (
  SELECT r.id,
         p.id IS NULL AS no_program,
         s.SeasonId IS NULL AS no_season,
         om.OrgMemberId IS NULL AS no_member,
         (om.OrgMemberId IS NOT NULL AND pe.PersonId IS NULL) AS no_person,
         (p.id IS NOT NULL AND o.OrgId IS NULL) AS no_organization
  FROM registration r
  LEFT JOIN program p ON p.id = r.programId
  LEFT JOIN season s ON s.SeasonId = r.seasonId
  LEFT JOIN org_member om ON om.OrgMemberId = r.memberId
  LEFT JOIN person pe ON pe.PersonId = om.PersonId
  LEFT JOIN organization o ON o.OrgId = p.orgId
)
SELECT * FROM f WHERE no_program OR no_season OR no_member OR no_person OR no_organization
