-- Reference result in DuckDB SQL, over views named after the tables.
-- Week-only counts for associations, both submission tracks and training.
SELECT 'associations' AS block, s.SeasonId AS seasonId, s.programId, count(*) AS windowed_count
FROM person_object_role r
JOIN division d ON d.DivisionId = r.MappedObjectId
JOIN season s ON s.SeasonId = d.SeasonId
WHERE lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false AND r.DateCreated BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00'
GROUP BY s.SeasonId, s.programId
UNION ALL
SELECT track || '_submissions', seasonId, programId, count(*)
FROM (SELECT 'reg' AS track, submittedDate AS ts, seasonId, programId FROM registration WHERE active AND submittedDate IS NOT NULL
  UNION ALL
  SELECT 'bgc', bgcSubmittedDate, seasonId, programId FROM registration WHERE bgcActive AND bgcSubmittedDate IS NOT NULL) WHERE ts BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' GROUP BY ALL
UNION ALL
SELECT 'training_completions', seasonId, CAST(NULL AS BIGINT), count(*)
FROM coach_class
WHERE CourseId IN (52, 53, 54, 55) AND lower(rtrim(OverallStatusId)) = 'c' AND OverallDateCompleted BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00'
GROUP BY seasonId
