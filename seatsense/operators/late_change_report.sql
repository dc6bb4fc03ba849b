-- Per day of change: changes, late arrivals (over an hour) and the largest delay in seconds.
WITH c AS (SELECT DISTINCT * FROM reservation_changes)
SELECT CAST(changed_at AS DATE) AS change_date, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE date_sub('second', changed_at, ingested_at) > 3600)::BIGINT AS late,
       max(date_sub('second', changed_at, ingested_at))::BIGINT AS max_delay_seconds
FROM c GROUP BY 1 ORDER BY 1
