-- Reference result in DuckDB SQL, over views named after the tables.
-- Week messages per organization and season, every contact/membership/role combination counting once.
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
