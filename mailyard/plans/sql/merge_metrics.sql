-- Push report of flow 'install_to_browse' joined from per-metric pivots; in long
-- form it equals the segment push report: one row per Date and column.
WITH base AS (
    SELECT Date, Campaign_Name AS label, coalesce(All_Platform_Impressions, 0) AS v1,
           coalesce(All_Platform_Clicks, 0) AS v2, coalesce(Goal_1_Click_Through_Converted_Users_All_Platform, 0) AS v3
    FROM push_stats
    WHERE flow = 'install_to_browse' AND Date IS NOT NULL AND Campaign_Name IS NOT NULL
),
cells AS (
    SELECT Date, label, CAST(sum(v1) AS BIGINT) AS m1, CAST(sum(v2) AS BIGINT) AS m2, CAST(sum(v3) AS BIGINT) AS m3
    FROM base GROUP BY Date, label
),
labels AS (SELECT DISTINCT label FROM cells),
n AS (SELECT count(*) AS n FROM labels),
blocks AS (
    SELECT * FROM (VALUES (1, 'All_Platform_Impressions', 'Total_Impressions'),
                          (2, 'All_Platform_Clicks', 'Total_Clicks'), (3, 'CTR', 'Total_CTR')) b(block, prefix, total)
),
cellcols AS (
    SELECT b.block, l.label, b.prefix || '_' || l.label AS raw,
           (b.block - 1) * (n.n + 1) + 1
             + row_number() OVER (PARTITION BY b.block ORDER BY b.prefix || '_' || l.label COLLATE "binary") AS position
    FROM blocks b CROSS JOIN labels l CROSS JOIN n
),
cleaned AS (
    SELECT *, replace(replace(replace(replace(raw, ': ', '_'), ':', '_'), '-', '_'), ' ', '_') AS clean FROM cellcols
),
named AS (
    SELECT block, label, position,
           CASE WHEN rn = 1 THEN clean ELSE clean || '_' || CAST(rn AS VARCHAR) END AS "column"
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(clean) ORDER BY position) AS rn FROM cleaned)
),
dates AS (SELECT DISTINCT Date FROM cells),
totals AS (
    SELECT Date, CAST(sum(m1) AS BIGINT) AS t1, CAST(sum(m2) AS BIGINT) AS t2, CAST(sum(m3) AS BIGINT) AS t3
    FROM cells GROUP BY Date
)
SELECT d.Date, c."column", CAST(c.position AS INTEGER) AS position,
       CASE c.block WHEN 1 THEN x.m1 WHEN 2 THEN x.m2 ELSE x.m3 END AS value
FROM dates d CROSS JOIN named c LEFT JOIN cells x ON x.Date = d.Date AND x.label = c.label
UNION ALL
SELECT t.Date, b.total, CAST((b.block - 1) * (n.n + 1) + 1 AS INTEGER),
       CASE b.block WHEN 1 THEN t.t1 WHEN 2 THEN t.t2 ELSE t.t3 END
FROM totals t CROSS JOIN blocks b CROSS JOIN n
