-- Reference result in DuckDB SQL, over views named after the tables.
-- Connected components of persons sharing an e-mail address or login, by transitive closure.
WITH RECURSIVE nodes AS (
  SELECT PersonId FROM person UNION SELECT PersonId FROM contact_method
), keys AS (
  SELECT PersonId, lower(rtrim(ContactValue)) AS k FROM contact_method
  WHERE lower(rtrim(ContactTypeId)) IN ('peml', 'ateml') AND ContactValue IS NOT NULL
  UNION
  SELECT PersonId, lower(rtrim(LoginUserName)) FROM person WHERE LoginUserName IS NOT NULL
), links AS (
  SELECT DISTINCT a.PersonId AS a, b.PersonId AS b FROM keys a JOIN keys b ON a.k = b.k
), reach(a, b) AS (
  SELECT PersonId, PersonId FROM nodes
  UNION
  SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), labels AS (
  SELECT a AS PersonId, min(b) AS cluster_id FROM reach GROUP BY a
)
SELECT PersonId, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
