-- Reference result in DuckDB SQL, over views named after the tables.
-- The daily run's description row: the snapshot of the report for 2026-01-11.
WITH report AS (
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
), assoc AS (
WITH c AS (
  SELECT s.SeasonId, s.programId, count(*) AS cum,
         count(*) FILTER (WHERE r.DateCreated >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM person_object_role r
  JOIN division d ON d.DivisionId = r.MappedObjectId
  JOIN season s ON s.SeasonId = d.SeasonId
  WHERE lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false AND r.DateCreated <= TIMESTAMP '2026-01-11 05:00:00'
  GROUP BY s.SeasonId, s.programId
)
SELECT SeasonId, programId, cum AS cumulative_associations, new AS new_associations_today,
       CASE WHEN cum = 0 THEN NULL ELSE CAST(((new * 20000 + cum) // (2 * cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_associations
FROM c
), reg_sub AS (
  SELECT seasonId, count(*) AS cum, count(*) FILTER (WHERE submittedDate >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM registration WHERE active AND submittedDate <= TIMESTAMP '2026-01-11 05:00:00' GROUP BY seasonId
), bgc_sub AS (
  SELECT seasonId, count(*) AS cum, count(*) FILTER (WHERE bgcSubmittedDate >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM registration WHERE bgcActive AND bgcSubmittedDate <= TIMESTAMP '2026-01-11 05:00:00' GROUP BY seasonId
), reg_req AS (
  SELECT seasonId, count(*) AS n FROM registration
  WHERE active AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' GROUP BY seasonId
), bgc_req AS (
  SELECT seasonId, count(*) AS n FROM registration
  WHERE bgcActive AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' GROUP BY seasonId
), reg_out AS (
  SELECT seasonId, count(*) AS n FROM registration
  WHERE active AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AND submittedDate IS NULL AND registrationStatus IS NOT NULL AND lower(rtrim(registrationStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')
  GROUP BY seasonId
), bgc_out AS (
  SELECT seasonId, count(*) AS n FROM registration
  WHERE bgcActive AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AND bgcSubmittedDate IS NULL AND bgcStatus IS NOT NULL AND lower(rtrim(bgcStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')
  GROUP BY seasonId
), train AS (
WITH c AS (
  SELECT seasonId, count(*) AS cum, count(*) FILTER (WHERE OverallDateCompleted >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM coach_class
  WHERE CourseId IN (52, 53, 54, 55) AND lower(rtrim(OverallStatusId)) = 'c' AND OverallDateCompleted <= TIMESTAMP '2026-01-11 05:00:00'
  GROUP BY seasonId
)
SELECT seasonId, cum AS cumulative_training_completions, new AS new_training_completions_today,
       CASE WHEN cum = 0 THEN NULL ELSE CAST(((new * 20000 + cum) // (2 * cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_training_completions
FROM c
), mail AS (
SELECT om.OrgId, s.SeasonId,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'training_reminder') AS training_reminders_sent_today,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'reg_reminder') AS reg_reminders_sent_today,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'bgc_reminder') AS bgc_reminders_sent_today,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'verification_code') AS verification_codes_sent_today,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'content_packages') AS content_packages_sent_today
FROM email_log el
JOIN contact_method m ON lower(rtrim(m.ContactValue)) = lower(rtrim(el.toEmail)) AND lower(rtrim(m.ContactTypeId)) IN ('peml', 'ateml')
JOIN org_member om ON om.PersonId = m.PersonId
JOIN organization o ON o.OrgId = om.OrgId
JOIN person_object_role r ON r.memberId = om.OrgMemberId AND lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false
JOIN division d ON d.DivisionId = r.MappedObjectId
JOIN season s ON s.SeasonId = d.SeasonId
WHERE el.dateCreated BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AND lower(rtrim(el.emailType)) IN ('training_reminder', 'reg_reminder', 'bgc_reminder', 'verification_code', 'content_packages')
GROUP BY om.OrgId, s.SeasonId
)
SELECT 'Report for (UTC): 01/04/2026 04:59:59 to 01/11/2026 05:00:00' AS "Report Period",
       spine.*,
       od.OD_First_Name, od.OD_Last_Name, od.OD_Email_Address, od.OD_contact_number,
       assoc.cumulative_associations, assoc.new_associations_today, assoc.percent_new_associations,
       CASE WHEN reg_req.n = 0 THEN NULL ELSE CAST(((reg_out.n * 20000 + reg_req.n) // (2 * reg_req.n)) * 0.01 AS DECIMAL(10,2)) END AS percent_reg_outstanding,
       reg_req.n AS total_reg_required, reg_out.n AS reg_still_outstanding,
       reg_sub.cum AS cumulative_reg_submissions, reg_sub.new AS new_reg_submissions_today, CASE WHEN reg_sub.cum = 0 THEN NULL ELSE CAST(((reg_sub.new * 20000 + reg_sub.cum) // (2 * reg_sub.cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_reg_submissions,
       CASE WHEN bgc_req.n = 0 THEN NULL ELSE CAST(((bgc_out.n * 20000 + bgc_req.n) // (2 * bgc_req.n)) * 0.01 AS DECIMAL(10,2)) END AS percent_bgc_outstanding,
       bgc_req.n AS total_bgc_required, bgc_out.n AS bgc_still_outstanding,
       bgc_sub.cum AS cumulative_bgc_submissions, bgc_sub.new AS new_bgc_submissions_today, CASE WHEN bgc_sub.cum = 0 THEN NULL ELSE CAST(((bgc_sub.new * 20000 + bgc_sub.cum) // (2 * bgc_sub.cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_bgc_submissions,
       train.cumulative_training_completions, train.new_training_completions_today, train.percent_new_training_completions,
       coalesce(mail.training_reminders_sent_today, 0) AS training_reminders_sent_today, coalesce(mail.reg_reminders_sent_today, 0) AS reg_reminders_sent_today, coalesce(mail.bgc_reminders_sent_today, 0) AS bgc_reminders_sent_today, coalesce(mail.verification_codes_sent_today, 0) AS verification_codes_sent_today, coalesce(mail.content_packages_sent_today, 0) AS content_packages_sent_today
FROM spine
LEFT JOIN od ON od.OrgId = spine.OrgId
LEFT JOIN assoc ON assoc.SeasonId = spine.SeasonId
LEFT JOIN reg_sub ON reg_sub.seasonId = spine.SeasonId
LEFT JOIN reg_out ON reg_out.seasonId = spine.SeasonId
LEFT JOIN bgc_out ON bgc_out.seasonId = spine.SeasonId
LEFT JOIN reg_req ON reg_req.seasonId = spine.SeasonId
LEFT JOIN bgc_req ON bgc_req.seasonId = spine.SeasonId
LEFT JOIN bgc_sub ON bgc_sub.seasonId = spine.SeasonId
LEFT JOIN train ON train.seasonId = spine.SeasonId
LEFT JOIN mail ON mail.OrgId = spine.OrgId AND mail.SeasonId = spine.SeasonId
)
SELECT 'season_activity_01_11_2026' AS snapshot_name, DATE '2026-01-11' AS report_date, count(*) AS rows_written FROM report
