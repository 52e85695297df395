-- Each offline month looks up whether the month before it was offline too; a start opens an outage.
WITH offline AS (
    SELECT field_name, production_month AS month, nullif(lower({{strip:shut_in_reason}}), '') AS cause, shut_in_kbd * day(last_day(production_month)) AS lost
    FROM field_store WHERE nameplate_kbd <> 0 AND 4 * shut_in_kbd > nameplate_kbd
),
months AS (SELECT DISTINCT field_name, month FROM offline),
starts AS (
    SELECT a.field_name, a.month AS outage_start FROM months a
    WHERE NOT EXISTS (SELECT 1 FROM months b WHERE b.field_name = a.field_name AND b.month = a.month - INTERVAL 1 MONTH)
),
placed AS (SELECT o.*, s.outage_start FROM offline o ASOF JOIN starts s ON o.field_name = s.field_name AND o.month >= s.outage_start),
causes AS (SELECT field_name, outage_start, cause, sum(lost) AS lost FROM placed WHERE cause IS NOT NULL GROUP BY ALL),
main AS (SELECT field_name, outage_start, cause FROM causes QUALIFY row_number() OVER (PARTITION BY field_name, outage_start ORDER BY lost DESC, cause) = 1),
outages AS (SELECT field_name, outage_start, max(month) AS outage_end, count(DISTINCT month) AS months, CAST(sum(lost) AS DECIMAL(20,3)) AS lost_kbbl FROM placed GROUP BY ALL)
SELECT o.*, m.cause,
       CASE WHEN EXISTS (SELECT 1 FROM field_store f WHERE f.field_name = o.field_name AND f.production_month = o.outage_end + INTERVAL 1 MONTH) THEN 'ended' ELSE 'open' END AS status
FROM outages o LEFT JOIN main m USING (field_name, outage_start)
