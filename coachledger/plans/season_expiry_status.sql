-- Reference result in DuckDB SQL, over views named after the tables.
-- Each season's status against now.
SELECT SeasonId,
       CASE WHEN TIMESTAMP '2026-01-12 11:00:00' > DefaultEndDate THEN 'EXPIRED' ELSE 'Active' END AS activation_status,
       SeasonId >= 10000 AS is_test,
       coalesce(DefaultEndDate >= TIMESTAMP '2026-01-12 11:00:00', false) AS live_in_weekly_report
FROM season
