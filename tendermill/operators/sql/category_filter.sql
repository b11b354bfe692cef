SELECT * FROM (${stage_lines}) WHERE regexp_matches(tender_id, 'L1|LE|LP|LQ|LR|CO|B2|H2|I2')
