WITH deliveries AS (SELECT update_id, count(*) AS copies FROM notice_updates GROUP BY update_id),
delays AS (
    SELECT *, floor((epoch_us(received_at) - epoch_us(changed_at)) / 3600e6)::BIGINT AS delay
    FROM ({{notice_versions}}) JOIN deliveries USING (update_id)
)
SELECT
    date_trunc('month', changed_on)::DATE AS month_start,
    count(*) AS versions,
    sum(copies - 1)::BIGINT AS redeliveries,
    count(*) FILTER (received_on > last_day(changed_on)) AS after_month_end,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_hours,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_hours,
    max(delay) AS max_delay_hours
FROM delays
GROUP BY month_start
