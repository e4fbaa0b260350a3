-- Reference result in DuckDB SQL, over views named after the tables.
-- Latest form state and counted courses completed per member and season.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) AS rn
    FROM registration WHERE memberId IS NOT NULL AND seasonId IS NOT NULL)
  WHERE rn = 1
), courses AS (
  SELECT memberId, seasonId,
         count(*) FILTER (WHERE CourseId IN (52, 53, 54, 55) AND lower(rtrim(OverallStatusId)) = 'c') AS done
  FROM coach_class GROUP BY ALL
)
SELECT coalesce(l.memberId, c.memberId) AS memberId, coalesce(l.seasonId, c.seasonId) AS seasonId,
       l.id AS form_id, l.active AS reg_active, l.registrationStatus, l.submittedDate,
       l.bgcActive AS bgc_active, l.bgcStatus, l.bgcSubmittedDate, coalesce(c.done, 0) AS courses_completed
FROM latest l FULL OUTER JOIN courses c ON c.memberId = l.memberId AND c.seasonId = l.seasonId
