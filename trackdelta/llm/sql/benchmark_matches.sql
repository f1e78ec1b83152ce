WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
),
occurrences AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
),
counts AS (SELECT id AS doc_id, term, count(*) AS tf FROM occurrences WHERE NOT is_item GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM counts GROUP BY ALL),
totals AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts, totals
    GROUP BY term, n_documents
),
scores AS (
    SELECT item.id AS item_id, doc_id,
        sum(w * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_documents // n_terms))))::BIGINT AS score
    FROM occurrences item JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    WHERE item.is_item
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
