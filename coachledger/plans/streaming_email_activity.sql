-- Reference result in DuckDB SQL, over views named after the tables.
-- Final state of the attribution stream: per Eastern day, organization and season.
SELECT CAST(timezone('America/New_York', timezone('UTC', el.dateCreated)) AS DATE) AS day, om.OrgId, s.SeasonId,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'training_reminder') AS training_reminders_sent,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'reg_reminder') AS reg_reminders_sent,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'bgc_reminder') AS bgc_reminders_sent,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'verification_code') AS verification_codes_sent,
       count(*) FILTER (WHERE lower(rtrim(el.emailType)) = 'content_packages') AS content_packages_sent
FROM email_log el
JOIN contact_method m ON lower(rtrim(m.ContactValue)) = lower(rtrim(el.toEmail)) AND lower(rtrim(m.ContactTypeId)) IN ('peml', 'ateml')
JOIN org_member om ON om.PersonId = m.PersonId
JOIN organization o ON o.OrgId = om.OrgId
JOIN person_object_role r ON r.memberId = om.OrgMemberId AND lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false
JOIN division d ON d.DivisionId = r.MappedObjectId
JOIN season s ON s.SeasonId = d.SeasonId
WHERE el.dateCreated IS NOT NULL AND lower(rtrim(el.emailType)) IN ('training_reminder', 'reg_reminder', 'bgc_reminder', 'verification_code', 'content_packages')
GROUP BY 1, 2, 3
