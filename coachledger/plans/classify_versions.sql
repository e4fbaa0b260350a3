-- Reference result in DuckDB SQL, over views named after the tables.
-- Every form version with its rank per member and season and one label per track.
SELECT id, memberId, seasonId, rn,
       CASE WHEN rn = 1 AND active = true THEN 'LATEST_ACTIVE'
            WHEN rn = 1 AND active = false THEN 'LATEST_INACTIVE'
            WHEN rn > 1 AND active = true THEN 'OLD_ACTIVE_ANOMALY'
            ELSE 'HISTORICAL' END AS regStatusDupIndicator,
       CASE WHEN rn = 1 AND bgcActive = true THEN 'LATEST_ACTIVE'
            WHEN rn = 1 AND bgcActive = false THEN 'LATEST_INACTIVE'
            WHEN rn > 1 AND bgcActive = true THEN 'OLD_ACTIVE_ANOMALY'
            ELSE 'HISTORICAL' END AS bgcStatusDupIndicator
FROM (SELECT *, row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) AS rn
  FROM registration)
