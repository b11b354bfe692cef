WITH loads AS (
    SELECT feed_id, count(*) FILTER (outcome = 'loaded') AS runs, max(to_date) FILTER (outcome = 'loaded') AS latest
    FROM (${replay_windows})
    GROUP BY feed_id
)
SELECT
    feed_id, saved_date AS previous_date, coalesce(latest, saved_date) AS last_run_date,
    coalesce(runs, 0) AS loaded_runs, coalesce(readable, true) AS readable
FROM (${saved_dates}) FULL JOIN loads USING (feed_id)
