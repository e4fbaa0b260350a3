-- Reference result in DuckDB SQL, over views named after the tables.
-- Forms submitted per season and program up to the week's end, within the week, and the share.
WITH c AS (
  SELECT seasonId, programId, count(*) AS cum, count(*) FILTER (WHERE bgcSubmittedDate >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM registration
  WHERE bgcActive AND bgcSubmittedDate <= TIMESTAMP '2026-01-11 05:00:00'
  GROUP BY seasonId, programId
)
SELECT seasonId, programId, cum AS cumulative_bgc_submissions, new AS new_bgc_submissions_today,
       CASE WHEN cum = 0 THEN NULL ELSE CAST(((new * 20000 + cum) // (2 * cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_bgc_submissions
FROM c
