-- Reference result in DuckDB SQL, over views named after the tables.
-- Counted course rows per season, completed by status, the rest open, and both shares.
WITH c AS (
  SELECT seasonId, count(*) AS n, count(*) FILTER (WHERE lower(rtrim(OverallStatusId)) = 'c') AS done
  FROM coach_class WHERE CourseId IN (52, 53, 54, 55) GROUP BY seasonId
)
SELECT seasonId, n AS course_rows, done AS completed_rows, n - done AS outstanding_rows,
       CASE WHEN n = 0 THEN NULL ELSE CAST(((done * 20000 + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) END AS percent_completed,
       CASE WHEN n = 0 THEN NULL ELSE CAST((((n - done) * 20000 + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) END AS percent_outstanding
FROM c
