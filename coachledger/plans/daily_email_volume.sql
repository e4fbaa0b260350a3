-- Reference result in DuckDB SQL, over views named after the tables.
-- Messages per Eastern day and type.
SELECT CAST(timezone('America/New_York', timezone('UTC', dateCreated)) AS DATE) AS day, upper(rtrim(emailType)) AS emailType, count(*) AS messages
FROM email_log WHERE dateCreated IS NOT NULL GROUP BY 1, 2
