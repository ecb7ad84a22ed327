-- Typed statistics of all landed campaign exports whose cells can be read.
WITH landed AS (
    SELECT 'email' AS channel, landed_table, Date, Campaign_Name, Total_Sent AS sent, Total_Open AS opened,
           Total_clicks AS clicked, Goal_one_Click_Through_Converted_Users AS converted
    FROM landed_email
    UNION ALL
    SELECT 'push', landed_table, Date, Campaign_Name, All_Platform_Impressions, NULL, All_Platform_Clicks,
           Goal_one_Click_Through_Converted_Users_All_Platform
    FROM landed_push
    UNION ALL
    SELECT 'sms', landed_table, Date, Campaign_Name, Sent, NULL, NULL, Goal_one_Conversions FROM landed_sms
), cells AS (
    SELECT channel, landed_table, nullif(nullif(trim(Date), ''), 'nan') AS day,
           CASE WHEN trim(Campaign_Name) NOT IN ('', 'nan') THEN Campaign_Name END AS Campaign_Name,
           [CASE WHEN trim(c) NOT IN ('', 'nan') THEN c END FOR c IN [sent, opened, clicked, converted]] AS counters
    FROM landed
), typed AS (
    SELECT *, TRY_CAST(split_part(day, ' ', 1) AS DATE) AS Date,
           [TRY_CAST(regexp_replace(c, '\.0$', '') AS BIGINT) FOR c IN counters] AS counts
    FROM cells
    WHERE coalesce(regexp_full_match(day, '\d{4}-\d\d-\d\d( .*)?'), true)
      AND len([c FOR c IN counters IF c IS NOT NULL AND NOT regexp_full_match(c, '\d+(\.0)?')]) = 0
)
SELECT channel, coalesce(own.flow, base.flow) AS flow, typed.Date, Campaign_Name,
       counts[1] AS sent, counts[2] AS opened, counts[3] AS clicked, counts[4] AS converted
FROM typed
LEFT JOIN flow_tables own ON typed.landed_table = own.landed_table
LEFT JOIN flow_tables base ON regexp_replace(typed.landed_table, '\d{4}_\d\d_\d\d$', '') = base.landed_table
WHERE coalesce(own.flow, base.flow) IS NOT NULL
  AND (day IS NULL OR typed.Date IS NOT NULL)
  AND len([1 FOR i IN range(1, 5) IF counters[i] IS NOT NULL AND counts[i] IS NULL]) = 0
