SELECT snapshot_id, tender_id, products FROM (${build_tenders})
