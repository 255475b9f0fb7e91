-- uses: lowered_documents
WITH RECURSIVE
    word_lists AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place:place + 1], ' ') AS shingle
        FROM (
            SELECT doc_id, words, unnest(range(1, greatest(len(words), 2))) AS place FROM word_lists WHERE len(words) > 0
        )
    ),
    sizes AS (SELECT doc_id, count(shingle) AS size FROM word_lists LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    intersections AS (
        SELECT one.doc_id, other.doc_id AS other_id, count(*) AS shared
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT intersections.doc_id, other_id
        FROM intersections
        JOIN sizes AS one ON one.doc_id = intersections.doc_id
        JOIN sizes AS other ON other.doc_id = other_id
        WHERE 100 * shared >= 80 * (one.size + other.size - shared)
    ),
    reachable(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
    )
SELECT doc_id, size AS n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, size
