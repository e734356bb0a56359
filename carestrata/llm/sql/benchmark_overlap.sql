WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT DISTINCT d.id AS doc_id, i.id::VARCHAR AS item_id, d.start - i.start AS shift,
        unnest(range(d.start, d.start + width)) AS place
    FROM (FROM windows WHERE NOT is_item) d JOIN (FROM windows WHERE is_item) i USING (width, run)
), stretches AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, item_id, shift, stretch) AS length
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, shift ORDER BY place) AS stretch FROM hits)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, coalesce(max(length), 0) AS longest_match
FROM texts LEFT JOIN stretches ON doc_id = id
WHERE NOT is_item
GROUP BY id
