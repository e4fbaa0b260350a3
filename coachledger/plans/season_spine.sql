-- Reference result in DuckDB SQL, over views named after the tables.
-- Live seasons x active service tiers, with organization and league.
SELECT p.leagueName AS league_name, o.OrgId, o.orgStatus, o.OrgName, p.id AS programId,
       p.defaultOnBoardingCoachStatusNumber AS DEFAULTONBOARD,
       p.includeBGCModule AS BGC, p.automatedBackgroundCheckReminders AS BGCREMIND,
       p.includeRegistrationModule AS REG, p.automatedRegistrationReminders AS REGREMIND,
       p.includeTrainingModule AS TRAIN, p.automatedTrainingReminders AS TRAINREMIND,
       p.name AS ProgramName, ps.levelOfServiceName AS LOS, ps.levelOfServiceId AS id,
       'https://portal.example/coach_entry/program/' || p.urlFriendlyName AS CEE_link,
       s.SeasonId, s.SeasonShortName
FROM season s
JOIN program p ON s.programId = p.id
JOIN program_subscription ps ON ps.programId = p.id AND ps.isActive
JOIN organization o ON p.orgId = o.OrgId
WHERE s.DefaultEndDate >= TIMESTAMP '2026-01-12 11:00:00'
