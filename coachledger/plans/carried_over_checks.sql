WITH RECURSIVE current_form AS (
  SELECT * FROM (
    SELECT * FROM registration WHERE memberId IS NOT NULL AND seasonId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) = 1
  ) WHERE bgcActive AND lower(rtrim(bgcStatus)) IN ('provided', 'provided_hardcopy', 'completed_previously')
),
path AS (
  SELECT id AS form_id, id AS place, 0 AS links, [id] AS passed, false AS circle FROM current_form
  UNION ALL
  SELECT p.form_id, n.id, p.links + 1, list_append(p.passed, n.id), list_contains(p.passed, n.id)
  FROM path p JOIN registration r ON r.id = p.place JOIN registration n ON n.id = r.originallySubmittedBgcFormId
  WHERE NOT p.circle
),
ends AS (SELECT form_id, arg_max(place, links) AS place, max(links) AS links, bool_or(circle) AS circle FROM path GROUP BY form_id)
SELECT
  c.id AS form_id, c.memberId, c.seasonId,
  CASE WHEN NOT e.circle THEN e.place END AS origin_id,
  CASE WHEN NOT e.circle THEN e.links END AS links,
  CASE WHEN NOT e.circle THEN o.bgcSubmittedDate END AS origin_submitted
FROM current_form c JOIN ends e ON e.form_id = c.id LEFT JOIN registration o ON o.id = e.place
