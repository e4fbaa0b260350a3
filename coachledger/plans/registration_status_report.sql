-- Reference result in DuckDB SQL, over views named after the tables.
-- The 46-column registration status report.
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
SELECT timezone('America/New_York', timezone('UTC', lastModifiedDate)) AS LastModifiedDateEastern, coachYouthOrgBefore, OrgName, orgStatus AS OrgStatus,
       ProgramName, SeasonShortName, ActivationDate, DefaultStartDate AS FPD, DefaultEndDate AS "End",
       CASE WHEN TIMESTAMP '2026-01-12 11:00:00' > DefaultEndDate THEN 'EXPIRED' ELSE 'Active' END AS "Activation Season?",
       OrgMemberId AS "Member Id", FirstName AS "Member First Name", LastName AS "Member Last Name",
       LoginUserName AS "Member Email", LoginVerifiedFlag, lastLoginDate,
       includeRegistrationModule AS "REG mod", automatedRegistrationReminders AS "REG reminders",
       registrationStatus AS "REG Status", active AS "REG Active", timezone('America/New_York', timezone('UTC', submittedDate)) AS "REG submittedDate Eastern",
       acknowledgementAccepted, signedFirstName, signedLastName, hardCopyProvided,
       includeBGCModule AS "BGC mod", automatedBackgroundCheckReminders AS "BGC reminders",
       bgcStatus AS "BGC Status", bgcActive AS "BGC Active", timezone('America/New_York', timezone('UTC', bgcSubmittedDate)) AS "BGC submittedDate Eastern",
       backgroundCheckAckAccepted, backgroundCheckAckFirstName, backgroundCheckAckLastName,
       migrationStatus, createdDate, timezone('America/New_York', timezone('UTC', createdDate)) AS "REG createdDate Eastern",
       id AS registrationFormId, originallySubmittedRegistrationId, originallySubmittedBgcFormId,
       orgStandardBgcProgramRevisionVersion, orgStandardProgramRevisionVersion,
       includeTrainingModule AS "TRAIN mod", automatedTrainingReminders AS "TRAIN reminders",
       rn, regStatusDupIndicator, bgcStatusDupIndicator
FROM rows
