SELECT *, prod_count > 30 AS filtered_out FROM (${distinct_product_count})
