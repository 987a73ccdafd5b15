WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[start:start + 4], ' ')
        FOR start IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS partner FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingled WHERE shingled.doc_id = reached.doc_id) AS n_shingles,
    min(partner) AS component_id,
    (SELECT count(*) FROM links
        WHERE links.doc_id = reached.doc_id AND links.partner != links.doc_id) AS n_links
FROM reached
GROUP BY doc_id
