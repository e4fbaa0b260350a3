-- Forms of the report week per live season, on the registration and the background-check
-- track: submitted, required, and required but still outstanding. :report_date is a DATE and
-- :now a TIMESTAMP_NTZ in UTC. The week ends at the Eastern midnight that opens the report
-- date and starts 7 days and starts 7 days and 1 second earlier on the Eastern clock; both ends count.
-- Only forms with a date in the week are read, and counted per season before they meet it.
WITH forms AS (
  SELECT
    *,
    convert_timezone('America/New_York', 'UTC', CAST(:report_date AS TIMESTAMP_NTZ)) AS week_end,
    convert_timezone('America/New_York', 'UTC', CAST(:report_date AS TIMESTAMP_NTZ) - INTERVAL '7 00:00:01' DAY TO SECOND) AS week_start
  FROM registration
),
marked AS (
  SELECT
    seasonId,
    active AND submittedDate BETWEEN week_start AND week_end AS reg_submitted,
    active AND createdDate BETWEEN week_start AND week_end AS reg_required,
    submittedDate IS NULL AND lower(rtrim(registrationStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously') AS reg_open,
    bgcActive AND bgcSubmittedDate BETWEEN week_start AND week_end AS bgc_submitted,
    bgcActive AND createdDate BETWEEN week_start AND week_end AS bgc_required,
    bgcSubmittedDate IS NULL AND lower(rtrim(bgcStatus)) NOT IN ('provided', 'provided_hardcopy', 'completed_previously') AS bgc_open
  FROM forms
  WHERE createdDate BETWEEN week_start AND week_end
    OR submittedDate BETWEEN week_start AND week_end
    OR bgcSubmittedDate BETWEEN week_start AND week_end
),
counts AS (
  SELECT
    seasonId,
    count_if(reg_submitted) AS reg_submitted,
    count_if(reg_required) AS reg_required,
    count_if(reg_required AND reg_open) AS reg_outstanding,
    count_if(bgc_submitted) AS bgc_submitted,
    count_if(bgc_required) AS bgc_required,
    count_if(bgc_required AND bgc_open) AS bgc_outstanding
  FROM marked
  GROUP BY seasonId
)
SELECT
  s.SeasonId,
  s.SeasonShortName,
  coalesce(c.reg_submitted, 0) AS reg_submitted,
  coalesce(c.reg_required, 0) AS reg_required,
  coalesce(c.reg_outstanding, 0) AS reg_outstanding,
  coalesce(c.bgc_submitted, 0) AS bgc_submitted,
  coalesce(c.bgc_required, 0) AS bgc_required,
  coalesce(c.bgc_outstanding, 0) AS bgc_outstanding
FROM season s
LEFT JOIN counts c ON c.seasonId = s.SeasonId
WHERE s.DefaultEndDate >= :now
