-- For each document, what is left once long lines that three documents share stay only in the last of them.
WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
),
lines AS MATERIALIZED (
    SELECT document, doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS number,
           translate(regexp_replace(unnest(lines), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM split
),
common AS (
    SELECT key, max(doc_id) AS keeper
    FROM lines
    WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT [doc_id]) >= 3
),
judged AS (
    SELECT lines.*, common.key IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM lines LEFT JOIN common ON lines.key = common.key
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY document, doc_id
