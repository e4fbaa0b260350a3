WITH latest AS (
  SELECT * FROM registration WHERE memberId IS NOT NULL AND seasonId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY memberId, seasonId ORDER BY lastModifiedDate DESC NULLS LAST, id DESC) = 1
), checks AS (
  SELECT f.id, f.memberId, f.seasonId, m.PersonId, f.bgcSubmittedDate, s.DefaultStartDate AS starts, s.DefaultEndDate AS ends,
    lower(rtrim(f.bgcStatus)) IN ('provided', 'provided_hardcopy', 'completed_previously') AS provided
  FROM latest f JOIN org_member m ON m.OrgMemberId = f.memberId JOIN season s ON s.SeasonId = f.seasonId
  WHERE f.bgcActive
)
SELECT o.id AS form_id, o.memberId, o.seasonId, p.id AS provided_form_id, p.seasonId AS provided_season_id, p.bgcSubmittedDate AS provided_date
FROM checks o
JOIN checks p ON p.PersonId = o.PersonId AND p.seasonId <> o.seasonId AND o.starts <= p.ends AND p.starts <= o.ends
WHERE NOT o.provided AND o.bgcSubmittedDate IS NULL AND o.ends >= TIMESTAMP '2026-01-12 11:00:00' AND p.provided
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.bgcSubmittedDate DESC NULLS LAST, p.id DESC) = 1
