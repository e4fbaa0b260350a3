-- Reference result in DuckDB SQL, over views named after the tables.
-- Counted courses completed per season up to the week's end, within the week, and the share.
WITH c AS (
  SELECT seasonId, count(*) AS cum, count(*) FILTER (WHERE OverallDateCompleted >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM coach_class
  WHERE CourseId IN (52, 53, 54, 55) AND lower(rtrim(OverallStatusId)) = 'c' AND OverallDateCompleted <= TIMESTAMP '2026-01-11 05:00:00'
  GROUP BY seasonId
)
SELECT seasonId, cum AS cumulative_training_completions, new AS new_training_completions_today,
       CASE WHEN cum = 0 THEN NULL ELSE CAST(((new * 20000 + cum) // (2 * cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_training_completions
FROM c
