WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), item_windows AS (
    SELECT item_id::VARCHAR AS item_id, words[place:place + 9] AS run
    FROM (
        SELECT item_id, words, unnest(range(1, greatest(len(words) - 8, 2))) AS place
        FROM texts WHERE doc_id IS NULL AND len(words) > 0
    )
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place,
        unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS onward
    FROM texts WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS hit
    FROM places JOIN item_windows ON onward[1] = run[1] AND onward[1:len(run)] = run
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
