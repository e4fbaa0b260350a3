-- Reference result in DuckDB SQL, over views named after the tables.
-- Submissions per Eastern day, track and season.
SELECT CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS day, track, seasonId, count(*) AS submissions
FROM (SELECT 'reg' AS track, submittedDate AS ts, seasonId, programId FROM registration WHERE active AND submittedDate IS NOT NULL
  UNION ALL
  SELECT 'bgc', bgcSubmittedDate, seasonId, programId FROM registration WHERE bgcActive AND bgcSubmittedDate IS NOT NULL) GROUP BY 1, 2, 3
