-- Export order of the SMS cohort report's rows: Date, then Week as text.
WITH keys AS (
    SELECT DISTINCT Date, split_part(split_part(Campaign_Name, ':', 2), '&', 1) AS Week
    FROM sms_stats
    WHERE flow = 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
      AND length(Campaign_Name) - length(replace(Campaign_Name, ':', '')) = 1
      AND length(split_part(Campaign_Name, ':', 2)) - length(replace(split_part(Campaign_Name, ':', 2), '&', '')) = 1
)
SELECT CAST(row_number() OVER (ORDER BY Date, Week COLLATE "binary") AS BIGINT) AS position, Date, Week FROM keys
