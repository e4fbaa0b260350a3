-- Reference result in DuckDB SQL, over views named after the tables.
-- Rows read, quarantined (NULL key) and written per extract.
SELECT 'organization' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE OrgId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE OrgId IS NULL) AS rows_written FROM organization
UNION ALL
SELECT 'program' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE id IS NULL) AS rows_written FROM program
UNION ALL
SELECT 'program_subscription' AS table_name, count(*) AS rows_read, 0 AS rows_quarantined, count(*) - 0 AS rows_written FROM program_subscription
UNION ALL
SELECT 'season' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE SeasonId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE SeasonId IS NULL) AS rows_written FROM season
UNION ALL
SELECT 'division' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE DivisionId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE DivisionId IS NULL) AS rows_written FROM division
UNION ALL
SELECT 'person' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE PersonId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE PersonId IS NULL) AS rows_written FROM person
UNION ALL
SELECT 'org_member' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE OrgMemberId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE OrgMemberId IS NULL) AS rows_written FROM org_member
UNION ALL
SELECT 'person_object_role' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE PersonObjectRoleId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE PersonObjectRoleId IS NULL) AS rows_written FROM person_object_role
UNION ALL
SELECT 'contact_method' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE ContactMethodId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE ContactMethodId IS NULL) AS rows_written FROM contact_method
UNION ALL
SELECT 'email_log' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE EmailLogId IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE EmailLogId IS NULL) AS rows_written FROM email_log
UNION ALL
SELECT 'registration' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE id IS NULL) AS rows_quarantined, count(*) - count(*) FILTER (WHERE id IS NULL) AS rows_written FROM registration
UNION ALL
SELECT 'coach_class' AS table_name, count(*) AS rows_read, 0 AS rows_quarantined, count(*) - 0 AS rows_written FROM coach_class
