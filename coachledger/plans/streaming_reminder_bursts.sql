WITH sent AS (
  SELECT DISTINCT EmailLogId, lower(rtrim(toEmail)) AS address, lower(rtrim(emailType)) AS kind, dateCreated
  FROM email_log
  WHERE lower(rtrim(emailType)) IN ('training_reminder', 'reg_reminder', 'bgc_reminder') AND dateCreated IS NOT NULL
), marked AS (
  SELECT *, coalesce(dateCreated - lag(dateCreated) OVER w >= INTERVAL 24 HOURS, true)::int AS opens
  FROM sent WINDOW w AS (PARTITION BY address ORDER BY dateCreated, EmailLogId)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY address ORDER BY dateCreated, EmailLogId) AS burst FROM marked
)
SELECT address, min(dateCreated) AS first_sent, max(dateCreated) AS last_sent, count(*) AS reminders,
  count(*) FILTER (kind = 'training_reminder') AS training_reminders,
  count(*) FILTER (kind = 'reg_reminder') AS reg_reminders,
  count(*) FILTER (kind = 'bgc_reminder') AS bgc_reminders
FROM numbered GROUP BY address, burst HAVING count(*) >= 3
