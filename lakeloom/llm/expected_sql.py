"""DuckDB reference SQL that computes the expected output of queries with exact results."""

WARC_ROUND_TRIP = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referring AS (
        SELECT *, CASE WHEN payload_bytes >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads
    )
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM referring"""

TEXT_NEAR_DUPLICATES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
        FROM placed QUALIFY place <= greatest(length - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
        WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
    ), reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reach JOIN links ON src = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""
