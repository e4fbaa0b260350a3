-- Reference result in DuckDB SQL, over views named after the tables.
-- Per live season: week-created required and outstanding forms on both tracks, summed over programs.
WITH c AS (
  SELECT seasonId,
         count(*) FILTER (WHERE active) AS rr,
         count(*) FILTER (WHERE active AND submittedDate IS NULL AND registrationStatus IS NOT NULL AND lower(rtrim(registrationStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')) AS ro,
         count(*) FILTER (WHERE bgcActive) AS br,
         count(*) FILTER (WHERE bgcActive AND bgcSubmittedDate IS NULL AND bgcStatus IS NOT NULL AND lower(rtrim(bgcStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously')) AS bo
  FROM registration WHERE createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00' GROUP BY seasonId
), j AS (
  SELECT s.SeasonId, coalesce(c.rr, 0) AS rr, coalesce(c.ro, 0) AS ro, coalesce(c.br, 0) AS br, coalesce(c.bo, 0) AS bo
  FROM season s LEFT JOIN c ON c.seasonId = s.SeasonId WHERE s.DefaultEndDate >= TIMESTAMP '2026-01-12 11:00:00'
)
SELECT SeasonId, rr AS reg_required, ro AS reg_outstanding, CASE WHEN rr = 0 THEN NULL ELSE CAST(((ro * 20000 + rr) // (2 * rr)) * 0.01 AS DECIMAL(10,2)) END AS percent_reg_outstanding,
       br AS bgc_required, bo AS bgc_outstanding, CASE WHEN br = 0 THEN NULL ELSE CAST(((bo * 20000 + br) // (2 * br)) * 0.01 AS DECIMAL(10,2)) END AS percent_bgc_outstanding
FROM j
