WITH live AS (SELECT * FROM season WHERE DefaultEndDate >= TIMESTAMP '2026-01-12 11:00:00'),
coaches AS (
  SELECT DISTINCT r.memberId, s.SeasonId, s.programId
  FROM person_object_role r JOIN division d ON r.MappedObjectId = d.DivisionId JOIN live s ON d.SeasonId = s.SeasonId
  WHERE lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false
),
latest AS (
  SELECT * FROM registration
  QUALIFY row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) = 1
),
open_courses AS (
  SELECT memberId, seasonId, count(*) AS n FROM (
    SELECT memberId, seasonId, CourseId FROM coach_class WHERE CourseId BETWEEN 52 AND 55
    GROUP BY ALL HAVING count(*) FILTER (lower(rtrim(OverallStatusId)) = 'c') = 0
  ) GROUP BY ALL
),
states AS (
  SELECT
    c.memberId, c.SeasonId, p.FirstName, p.LastName,
    CASE WHEN g.includeRegistrationModule IS NOT TRUE THEN 'off' WHEN f.active IS NOT TRUE THEN 'missing'
         WHEN f.submittedDate IS NOT NULL OR lower(rtrim(f.registrationStatus)) IN ('provided', 'provided_hardcopy', 'completed_previously')
         THEN 'provided' ELSE 'open' END AS registration_state,
    CASE WHEN g.includeBGCModule IS NOT TRUE THEN 'off' WHEN f.bgcActive IS NOT TRUE THEN 'missing'
         WHEN f.bgcSubmittedDate IS NOT NULL OR lower(rtrim(f.bgcStatus)) IN ('provided', 'provided_hardcopy', 'completed_previously')
         THEN 'provided' ELSE 'open' END AS bgc_state,
    CASE WHEN g.includeTrainingModule THEN coalesce(o.n, 0) ELSE 0 END AS courses_open
  FROM coaches c
  LEFT JOIN program g ON g.id = c.programId
  LEFT JOIN latest f ON f.memberId = c.memberId AND f.seasonId = c.SeasonId
  LEFT JOIN open_courses o ON o.memberId = c.memberId AND o.seasonId = c.SeasonId
  LEFT JOIN org_member m ON m.OrgMemberId = c.memberId
  LEFT JOIN person p ON p.PersonId = m.PersonId
)
SELECT *, registration_state IN ('off', 'provided') AND bgc_state IN ('off', 'provided') AND courses_open = 0 AS cleared FROM states
