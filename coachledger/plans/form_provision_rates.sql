-- Reference result in DuckDB SQL, over views named after the tables.
-- Per season and track: flagged forms, those with a submission time or a satisfied status, and the share.
WITH f AS (
  SELECT seasonId, 'reg' AS track,
         submittedDate IS NOT NULL OR coalesce(lower(rtrim(registrationStatus)) IN ('provided', 'provided_hardcopy', 'completed_previously'), false) AS provided
  FROM registration WHERE active
  UNION ALL
  SELECT seasonId, 'bgc',
         bgcSubmittedDate IS NOT NULL OR coalesce(lower(rtrim(bgcStatus)) IN ('provided', 'provided_hardcopy', 'completed_previously'), false)
  FROM registration WHERE bgcActive
), c AS (
  SELECT seasonId, track, count(*) AS forms, count(*) FILTER (WHERE provided) AS provided FROM f GROUP BY ALL
)
SELECT seasonId, track, forms, provided,
       CASE WHEN forms = 0 THEN NULL ELSE CAST(((provided * 20000 + forms) // (2 * forms)) * 0.01 AS DECIMAL(10,2)) END AS percent_provided
FROM c
