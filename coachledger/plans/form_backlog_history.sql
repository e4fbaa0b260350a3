WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-02-15', INTERVAL 1 DAY)) AS DATE) AS report_date),
instants AS (SELECT report_date, timezone('UTC', timezone('America/New_York', CAST(report_date AS TIMESTAMP))) AS t FROM days),
in_force AS (
  SELECT report_date, t, seasonId, submittedDate, bgcSubmittedDate
  FROM instants JOIN registration ON createdDate <= t
  WHERE memberId IS NOT NULL AND seasonId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_date, memberId, seasonId ORDER BY createdDate DESC, id DESC) = 1
)
SELECT
  report_date, seasonId, count(*) AS forms,
  count(*) FILTER (submittedDate IS NULL OR submittedDate > t) AS reg_open,
  count(*) FILTER (bgcSubmittedDate IS NULL OR bgcSubmittedDate > t) AS bgc_open
FROM in_force GROUP BY ALL
