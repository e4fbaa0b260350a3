-- Reference result in DuckDB SQL, over views named after the tables.
-- Log ids occurring more than once, and whether their rows are all equal.
WITH v AS (SELECT EmailLogId, toEmail, emailType, dateCreated, count(*) AS n FROM email_log GROUP BY ALL)
SELECT EmailLogId, CAST(sum(n) AS BIGINT) AS occurrences, count(*) = 1 AS identical
FROM v GROUP BY EmailLogId HAVING sum(n) >= 2
