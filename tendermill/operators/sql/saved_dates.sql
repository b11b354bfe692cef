-- Whether each feed's state is a JSON object, and the date that it holds.
WITH objects AS (
    SELECT feed_id, CASE WHEN json_valid(state_json)
        AND regexp_matches(state_json, '^\s*\{') THEN state_json END AS state
    FROM feed_states
),
date_cells AS (
    SELECT feed_id, state, json_extract_string(state, '$$.*')[
        len(json_keys(state)) + 1 - list_position(list_reverse(json_keys(state)), 'last_run_date')
    ] AS cell
    FROM objects
)
SELECT feed_id, state IS NOT NULL AS readable, moment::DATE AS saved_date
FROM date_cells LEFT JOIN (${parsed_times}) USING (cell)
