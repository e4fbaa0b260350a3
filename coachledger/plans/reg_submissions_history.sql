-- Reference result in DuckDB SQL, over views named after the tables.
-- Weekly submission metrics for every report date from 2025-11-01 to 2026-02-15.
WITH dates AS (
  SELECT CAST(d AS DATE) AS report_date,
         timezone('UTC', timezone('America/New_York', CAST(d AS TIMESTAMP))) AS w_end,
         timezone('UTC', timezone('America/New_York', CAST(d AS TIMESTAMP) - INTERVAL 7 DAY - INTERVAL 1 SECOND)) AS w_start
  FROM range(DATE '2025-11-01', DATE '2026-02-16', INTERVAL 1 DAY) t(d)
), ev AS (
  SELECT 'reg' AS track, submittedDate AS ts, seasonId, programId FROM registration WHERE active AND submittedDate IS NOT NULL
  UNION ALL
  SELECT 'bgc', bgcSubmittedDate, seasonId, programId FROM registration WHERE bgcActive AND bgcSubmittedDate IS NOT NULL
)
SELECT dates.report_date, ev.track, ev.seasonId, ev.programId, count(*) AS cumulative,
       count(*) FILTER (WHERE ev.ts >= dates.w_start) AS new
FROM dates JOIN ev ON ev.ts <= dates.w_end
GROUP BY ALL
