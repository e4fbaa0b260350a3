-- Reference result in DuckDB SQL, over views named after the tables.
-- The snapshot row of the season table written with no prefix and no date.
SELECT 'Report_01_12_2026' AS snapshot_name, count(*) AS rows_written FROM season
