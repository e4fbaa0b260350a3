WITH forms AS (
  SELECT id, memberId, seasonId, createdDate, 'reg' AS track, submittedDate AS submitted, 'reg_reminder' AS kind
  FROM registration WHERE active AND createdDate IS NOT NULL
  UNION ALL
  SELECT id, memberId, seasonId, createdDate, 'bgc', bgcSubmittedDate, 'bgc_reminder'
  FROM registration WHERE bgcActive AND createdDate IS NOT NULL
),
addresses AS (
  SELECT DISTINCT m.OrgMemberId AS memberId, lower(rtrim(c.ContactValue)) AS address
  FROM org_member m JOIN contact_method c ON c.PersonId = m.PersonId
  WHERE lower(rtrim(c.ContactTypeId)) IN ('peml', 'ateml')
),
sent AS (SELECT DISTINCT lower(rtrim(toEmail)) AS address, lower(rtrim(emailType)) AS kind, dateCreated FROM email_log),
last_reminder AS (
  SELECT f.id, f.track, max(s.dateCreated) AS at
  FROM forms f JOIN addresses a ON a.memberId = f.memberId
  JOIN sent s ON s.address = a.address AND s.kind = f.kind AND s.dateCreated >= f.createdDate AND (f.submitted IS NULL OR s.dateCreated <= f.submitted)
  GROUP BY f.id, f.track
)
SELECT
  f.seasonId, f.track, count(*) AS forms, count(l.at) AS reminded,
  count(*) FILTER (l.at IS NOT NULL AND f.submitted IS NOT NULL) AS submitted_after_reminder,
  avg(date_diff('microsecond', l.at, f.submitted) / 3.6e9) AS avg_hours_to_submission
FROM forms f LEFT JOIN last_reminder l ON l.id = f.id AND l.track = f.track
GROUP BY f.seasonId, f.track
