WITH forms AS (
  SELECT seasonId, 'reg' AS track, active AS flag, createdDate, submittedDate AS submitted, registrationStatus AS status FROM registration
  UNION ALL
  SELECT seasonId, 'bgc', bgcActive, createdDate, bgcSubmittedDate, bgcStatus FROM registration
),
marked AS (
  SELECT
    seasonId, track,
    submitted BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AS in_week,
    createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' AS required,
    submitted IS NULL AND lower(rtrim(status)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously') AS waiting
  FROM forms WHERE flag
)
SELECT
  s.SeasonId, s.SeasonShortName,
  count(*) FILTER (track = 'reg' AND in_week) AS reg_submitted,
  count(*) FILTER (track = 'reg' AND required) AS reg_required,
  count(*) FILTER (track = 'reg' AND required AND waiting) AS reg_outstanding,
  count(*) FILTER (track = 'bgc' AND in_week) AS bgc_submitted,
  count(*) FILTER (track = 'bgc' AND required) AS bgc_required,
  count(*) FILTER (track = 'bgc' AND required AND waiting) AS bgc_outstanding
FROM season s LEFT JOIN marked m ON m.seasonId = s.SeasonId
WHERE s.DefaultEndDate >= TIMESTAMP '2026-01-12 11:00:00'
GROUP BY s.SeasonId, s.SeasonShortName
