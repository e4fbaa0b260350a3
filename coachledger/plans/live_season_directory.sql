-- Reference result in DuckDB SQL, over views named after the tables.
-- Spine rows x the organization's director rows; no director gives NULL contact columns.
WITH spine AS (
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
), od AS (
WITH d AS (
  SELECT por.PersonId, o.OrgId, p.FirstName, p.LastName
  FROM person_object_role por
  JOIN person p ON p.PersonId = por.PersonId
  JOIN organization o ON o.OrgId = por.MappedObjectId
  WHERE lower(rtrim(por.RoleId)) = 'od' AND por.DeletedFlag = false
), e AS (
  SELECT PersonId, ContactValue FROM contact_method
  WHERE lower(rtrim(ContactTypeId)) = 'peml' AND ActiveFlag
), ph AS (
  SELECT PersonId, string_agg(ContactValue, ', ' ORDER BY ContactValue) AS nums
  FROM contact_method
  WHERE ActiveFlag AND lower(rtrim(ContactTypeId)) IN ('hmfon', 'wkfon', 'clfon', 'ofon') AND ContactValue IS NOT NULL
  GROUP BY PersonId
)
SELECT d.OrgId, d.PersonId, d.FirstName AS OD_First_Name, d.LastName AS OD_Last_Name,
       e.ContactValue AS OD_Email_Address, ph.nums AS OD_contact_number
FROM d LEFT JOIN e ON e.PersonId = d.PersonId LEFT JOIN ph ON ph.PersonId = d.PersonId
)
SELECT spine.*, od.OD_First_Name, od.OD_Last_Name, od.OD_Email_Address, od.OD_contact_number
FROM spine LEFT JOIN od ON od.OrgId = spine.OrgId
