-- Reference result in DuckDB SQL, over views named after the tables.
-- The message log read back from its text export: the same multiset of rows.
SELECT EmailLogId, toEmail, emailType, dateCreated FROM email_log
