-- Complete cohort SMS grid: every (Date, Week) row with every Day label seen, absent cells 0.
WITH split AS (
    SELECT Date, split_part(split_part(Campaign_Name, ':', 2), '&', 1) AS Week,
           replace(split_part(split_part(Campaign_Name, ':', 2), '&', 2), ' ', '') AS Day, Sent, Goal_1_Conversions
    FROM sms_stats
    WHERE flow = 'base_cohorts' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
      AND length(Campaign_Name) - length(replace(Campaign_Name, ':', '')) = 1
      AND length(split_part(Campaign_Name, ':', 2)) - length(replace(split_part(Campaign_Name, ':', 2), '&', '')) = 1
), cells AS (
    SELECT Date, Week, Day, CAST(sum(coalesce(Sent, 0)) AS BIGINT) AS Sent,
           CAST(sum(coalesce(Goal_1_Conversions, 0)) AS BIGINT) AS Goal_1_Conversions
    FROM split GROUP BY Date, Week, Day
), keys AS (SELECT DISTINCT Date, Week FROM cells), days AS (SELECT DISTINCT Day FROM cells)
SELECT k.Date, k.Week, d.Day, coalesce(c.Sent, 0) AS Sent, coalesce(c.Goal_1_Conversions, 0) AS Goal_1_Conversions,
       c.Day IS NOT NULL AS present
FROM keys k CROSS JOIN days d LEFT JOIN cells c ON c.Date = k.Date AND c.Week = k.Week AND c.Day = d.Day
