-- Reference result in DuckDB SQL, over views named after the tables.
-- Report rows ranked beyond 2.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) AS rn
  FROM registration
), rows AS (
  SELECT r.*, CASE WHEN rn = 1 AND r.active = true THEN 'LATEST_ACTIVE'
            WHEN rn = 1 AND r.active = false THEN 'LATEST_INACTIVE'
            WHEN rn > 1 AND r.active = true THEN 'OLD_ACTIVE_ANOMALY'
            ELSE 'HISTORICAL' END AS regStatusDupIndicator, CASE WHEN rn = 1 AND r.bgcActive = true THEN 'LATEST_ACTIVE'
            WHEN rn = 1 AND r.bgcActive = false THEN 'LATEST_INACTIVE'
            WHEN rn > 1 AND r.bgcActive = true THEN 'OLD_ACTIVE_ANOMALY'
            ELSE 'HISTORICAL' END AS bgcStatusDupIndicator,
         p.name AS ProgramName, p.leagueId, p.includeRegistrationModule, p.automatedRegistrationReminders,
         p.includeBGCModule, p.automatedBackgroundCheckReminders, p.includeTrainingModule, p.automatedTrainingReminders,
         s.SeasonShortName, s.ActivationDate, s.DefaultStartDate, s.DefaultEndDate,
         om.OrgMemberId, pe.FirstName, pe.LastName, pe.LoginUserName, pe.LoginVerifiedFlag, pe.lastLoginDate,
         o.OrgName, o.orgStatus
  FROM r
  JOIN program p ON p.id = r.programId
  JOIN season s ON s.SeasonId = r.seasonId
  JOIN org_member om ON om.OrgMemberId = r.memberId
  JOIN person pe ON pe.PersonId = om.PersonId
  JOIN organization o ON o.OrgId = p.orgId
  WHERE s.SeasonId < 10000
)
SELECT id AS registrationFormId, memberId, seasonId, rn, lastModifiedDate FROM rows WHERE rn > 2
