SELECT * FROM (
    SELECT record_id, unnest([
        CASE WHEN tender_id IS NULL OR tender_name IS NULL OR organism IS NULL OR region_name IS NULL
            OR publish_date IS NULL OR prod_count IS NULL OR filtered_out IS NULL OR budget IS NULL
            OR products IS NULL OR control_lic_obs IS NULL OR selected IS NULL OR link IS NULL THEN 'missing_field' END,
        CASE WHEN NOT regexp_matches(tender_id, 'L1|LE|LP|LQ|LR|CO|B2|H2|I2') THEN 'category' END,
        CASE WHEN len(products) = 0 THEN 'no_products' END,
        CASE WHEN len([p FOR p IN products IF p.description IS NULL OR p.unit IS NULL]) > 0 THEN 'bad_product' END,
        CASE WHEN products IS NOT NULL AND (prod_count < 0 OR prod_count > len(products)) THEN 'count' END,
        CASE WHEN filtered_out <> (prod_count > 30) THEN 'flag' END,
        CASE WHEN link <> 'http://portal.example/tender?id=' || tender_id THEN 'link' END
    ]) AS rule_name, tender_id
    FROM tender_store
)
WHERE rule_name IS NOT NULL
