WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT doc_id, len(own) AS size, unnest(own) AS shingle
    FROM (SELECT doc_id, list_distinct([coalesce(array_to_string(words[i + 1 : i + 5], ' '), '')
        FOR i IN range(greatest(len(words) - 4, 1))]) AS own FROM texts)
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    FROM links
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, min(other) AS class_id, any_value(n_links) AS n_links, count(*) AS class_size,
    doc_id = class_id AS kept
FROM reached JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
GROUP BY doc_id
