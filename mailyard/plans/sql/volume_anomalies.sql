-- Days whose volume is missing, or under half or over twice the median of the 28 days before.
WITH volumes AS (
    SELECT 'email' AS channel, flow, Date, sum(coalesce(Total_Sent, 0)) AS volume
    FROM email_stats WHERE Date IS NOT NULL AND Campaign_Name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'push', flow, Date, sum(coalesce(All_Platform_Impressions, 0))
    FROM push_stats WHERE Date IS NOT NULL AND Campaign_Name IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'sms', flow, Date, sum(coalesce(Sent, 0))
    FROM sms_stats WHERE Date IS NOT NULL AND Campaign_Name IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT channel, flow, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS Date
    FROM (SELECT channel, flow, min(Date) AS first, max(Date) AS last FROM volumes GROUP BY ALL)
), judged AS (
    SELECT c.channel, c.flow, c.Date, median(v.volume) AS baseline
    FROM calendar c
    JOIN volumes v ON v.channel = c.channel AND v.flow = c.flow AND v.Date BETWEEN c.Date - 28 AND c.Date - 1
    GROUP BY ALL HAVING count(*) >= 7
), marked AS (
    SELECT j.channel, j.flow, j.Date, CAST(v.volume AS BIGINT) AS volume, j.baseline,
           CASE WHEN v.volume IS NULL THEN 'missing' WHEN 2 * v.volume < j.baseline THEN 'low'
                WHEN v.volume > 2 * j.baseline THEN 'high' END AS problem
    FROM judged j LEFT JOIN volumes v USING (channel, flow, Date)
)
SELECT channel, flow, Date, problem, volume, CAST(baseline AS DOUBLE) AS baseline
FROM marked WHERE problem IS NOT NULL
