-- Reference result in DuckDB SQL, over views named after the tables.
-- Week messages whose recipient matches no e-mail contact, per type.
SELECT upper(rtrim(el.emailType)) AS emailType, count(*) AS messages, count(DISTINCT lower(rtrim(el.toEmail))) AS addresses
FROM email_log el
WHERE el.dateCreated BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AND lower(rtrim(el.emailType)) IN ('training_reminder', 'reg_reminder', 'bgc_reminder', 'verification_code', 'content_packages')
  AND NOT EXISTS (
    SELECT 1 FROM contact_method cm
    WHERE lower(rtrim(cm.ContactTypeId)) IN ('peml', 'ateml') AND lower(rtrim(cm.ContactValue)) = lower(rtrim(el.toEmail)))
GROUP BY 1
