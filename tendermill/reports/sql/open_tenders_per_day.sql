WITH periods AS (
    SELECT coalesce(region_name, '') AS region_name, publish_date::DATE AS first_day, close_date::DATE AS last_day
    FROM (${stored_tenders})
    WHERE close_date >= publish_date
),
calendar AS (
    SELECT region_name,
        unnest((SELECT generate_series(min(first_day),
            max(first_day), INTERVAL 1 DAY) FROM periods))::DATE AS calendar_date
    FROM (SELECT DISTINCT region_name FROM periods)
)
SELECT
    region_name,
    calendar_date,
    count(*) FILTER (first_day = calendar_date) AS opened,
    count(*) FILTER (last_day = calendar_date) AS closing,
    count(*) FILTER (calendar_date BETWEEN first_day AND last_day) AS open_tenders
FROM calendar JOIN periods USING (region_name)
GROUP BY region_name, calendar_date
