WITH tracks AS (
  SELECT id, memberId, createdDate, submittedDate AS submitted, 'reg' AS track FROM registration
  UNION ALL
  SELECT id, memberId, createdDate, bgcSubmittedDate, 'bgc' FROM registration
), contacts AS (
  SELECT DISTINCT PersonId, lower(rtrim(ContactValue)) AS address FROM contact_method
  WHERE lower(rtrim(ContactTypeId)) IN ('peml', 'ateml') AND ContactValue IS NOT NULL
), forms AS (
  SELECT c.address, f.track, f.createdDate, f.submitted
  FROM contacts c JOIN org_member m ON m.PersonId = c.PersonId JOIN tracks f ON f.memberId = m.OrgMemberId
), reminders AS (
  SELECT DISTINCT EmailLogId, CASE lower(rtrim(emailType)) WHEN 'reg_reminder' THEN 'reg' ELSE 'bgc' END AS track,
    lower(rtrim(toEmail)) AS address, dateCreated
  FROM email_log
  WHERE lower(rtrim(emailType)) IN ('reg_reminder', 'bgc_reminder') AND dateCreated IS NOT NULL
    AND lower(rtrim(toEmail)) IN (SELECT address FROM contacts)
)
SELECT r.EmailLogId, r.track, r.address, r.dateCreated, max(f.submitted) FILTER (f.submitted < r.dateCreated) AS last_submitted
FROM reminders r LEFT JOIN forms f ON f.address = r.address AND f.track = r.track
GROUP BY ALL
HAVING count(*) FILTER (
  f.track IS NOT NULL AND (f.createdDate IS NULL OR f.createdDate <= r.dateCreated) AND (f.submitted IS NULL OR f.submitted >= r.dateCreated)
) = 0
