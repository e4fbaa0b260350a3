-- Reference result in DuckDB SQL, over views named after the tables.
-- Week-created forms still open, per season and program, and their share of required.
WITH c AS (
  SELECT seasonId, programId, count(*) AS required,
         count(*) FILTER (WHERE bgcSubmittedDate IS NULL AND bgcStatus IS NOT NULL
                          AND lower(rtrim(bgcStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')) AS open
  FROM registration
  WHERE bgcActive AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00'
  GROUP BY seasonId, programId
)
SELECT seasonId, programId, open AS bgc_still_outstanding, CASE WHEN required = 0 THEN NULL ELSE CAST(((open * 20000 + required) // (2 * required)) * 0.01 AS DECIMAL(10,2)) END AS percent_bgc_outstanding
FROM c WHERE open > 0
