-- Reference result in DuckDB SQL, over views named after the tables.
-- Forms of the track created within the week, per season and program.
SELECT seasonId, programId, count(*) AS total_bgc_required
FROM registration
WHERE bgcActive AND createdDate BETWEEN TIMESTAMP '2026-01-04 04:59:59' AND TIMESTAMP '2026-01-11 05:00:00'
GROUP BY seasonId, programId
