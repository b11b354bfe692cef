WITH yielded AS (${replayed_documents})
SELECT * FROM (${loaded_store})
