WITH roles AS (
  SELECT r.memberId, s.SeasonId, min(r.DateCreated) AS taken
  FROM person_object_role r
  JOIN division d ON r.MappedObjectId = d.DivisionId
  JOIN season s ON d.SeasonId = s.SeasonId
  WHERE lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false AND r.DateCreated IS NOT NULL
  GROUP BY ALL
), steps AS (
  SELECT memberId, SeasonId, taken, 1 AS nth, 'role' AS step FROM roles
  UNION ALL
  SELECT memberId, seasonId, min(submittedDate), 2, 'registration' FROM registration GROUP BY ALL
  UNION ALL
  SELECT memberId, seasonId, min(bgcSubmittedDate), 3, 'background' FROM registration GROUP BY ALL
  UNION ALL
  SELECT memberId, seasonId, min(OverallDateCompleted), 4, 'training' FROM coach_class
  WHERE CourseId BETWEEN 52 AND 55 AND lower(rtrim(OverallStatusId)) = 'c' GROUP BY ALL
), coaches AS (
  SELECT r.memberId, r.SeasonId, string_agg(s.step, ' > ' ORDER BY s.taken, s.nth) AS path,
    date_diff('microsecond', min(s.taken), max(s.taken)) / 86400e6 AS days
  FROM roles r
  JOIN steps s ON s.SeasonId = r.SeasonId AND s.taken IS NOT NULL
    AND (s.memberId = r.memberId OR (r.memberId IS NULL AND s.memberId IS NULL AND s.nth = 1))
  GROUP BY ALL
)
SELECT SeasonId, path, count(*) AS coaches, avg(days) AS avg_days FROM coaches GROUP BY ALL
