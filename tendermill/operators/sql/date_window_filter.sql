SELECT * FROM (${stage_lines}) WHERE publish_date BETWEEN TIMESTAMP '2026-05-29' AND TIMESTAMP '2026-06-10'
