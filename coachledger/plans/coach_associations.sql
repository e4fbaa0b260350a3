-- Reference result in DuckDB SQL, over views named after the tables.
-- Coach grants per season up to the week's end, within the week, and the share.
WITH c AS (
  SELECT s.SeasonId, s.programId, count(*) AS cum,
         count(*) FILTER (WHERE r.DateCreated >= TIMESTAMP '2026-01-04 04:59:59') AS new
  FROM person_object_role r
  JOIN division d ON d.DivisionId = r.MappedObjectId
  JOIN season s ON s.SeasonId = d.SeasonId
  WHERE lower(rtrim(r.RoleId)) IN ('hc', 'ac') AND r.DeletedFlag = false AND r.DateCreated <= TIMESTAMP '2026-01-11 05:00:00'
  GROUP BY s.SeasonId, s.programId
)
SELECT SeasonId, programId, cum AS cumulative_associations, new AS new_associations_today,
       CASE WHEN cum = 0 THEN NULL ELSE CAST(((new * 20000 + cum) // (2 * cum)) * 0.01 AS DECIMAL(10,2)) END AS percent_new_associations
FROM c
