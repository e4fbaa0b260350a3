-- Reference result in DuckDB SQL, over views named after the tables.
-- Exact latencies at ranks ceil(0.5 n) and ceil(0.9 n) per season; the sketch
-- returns these values while a group is small relative to its accuracy.
WITH l AS (
  SELECT seasonId, date_diff('microsecond', createdDate, submittedDate) / 3.6e9 AS h
  FROM registration
  WHERE active AND createdDate IS NOT NULL AND submittedDate IS NOT NULL AND submittedDate >= createdDate
), r AS (
  SELECT seasonId, h, row_number() OVER (PARTITION BY seasonId ORDER BY h) AS k, count(*) OVER (PARTITION BY seasonId) AS n
  FROM l
)
SELECT seasonId, max(n) AS forms,
       max(h) FILTER (WHERE k = (n + 1) // 2) AS p50_hours,
       max(h) FILTER (WHERE k = (9 * n + 9) // 10) AS p90_hours
FROM r GROUP BY seasonId
