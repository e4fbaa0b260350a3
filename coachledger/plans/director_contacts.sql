-- Reference result in DuckDB SQL, over views named after the tables.
-- One row per undeleted director role and active primary e-mail.
WITH d AS (
  SELECT por.PersonId, o.OrgId, p.FirstName, p.LastName
  FROM person_object_role por
  JOIN person p ON p.PersonId = por.PersonId
  JOIN organization o ON o.OrgId = por.MappedObjectId
  WHERE lower(rtrim(por.RoleId)) = 'od' AND por.DeletedFlag = false
), e AS (
  SELECT PersonId, ContactValue FROM contact_method
  WHERE lower(rtrim(ContactTypeId)) = 'peml' AND ActiveFlag
), ph AS (
  SELECT PersonId, string_agg(ContactValue, ', ' ORDER BY ContactValue) AS nums
  FROM contact_method
  WHERE ActiveFlag AND lower(rtrim(ContactTypeId)) IN ('hmfon', 'wkfon', 'clfon', 'ofon') AND ContactValue IS NOT NULL
  GROUP BY PersonId
)
SELECT d.OrgId, d.PersonId, d.FirstName AS OD_First_Name, d.LastName AS OD_Last_Name,
       e.ContactValue AS OD_Email_Address, ph.nums AS OD_contact_number
FROM d LEFT JOIN e ON e.PersonId = d.PersonId LEFT JOIN ph ON ph.PersonId = d.PersonId
