"""Reference implementations of five of the `queries`, as DuckDB SQL over a data folder's tables.

Each one computes its result naively, without hash-based matching or regard for scale, and the
tests compare the query's output against it. Ids are assumed to be non-null and unique.
"""

REPEATED_WORD_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place AS start
    FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS cut FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (cut IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

REPEATED_BYTE_REMOVAL_SQL = """
WITH places AS (
    SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place
    FROM (SELECT doc_id, encode(text) AS bytes FROM documents)
), windows AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS digits, bytes[place:place + 99] AS ahead
    FROM places
), repeats AS (
    SELECT doc_id, place, digits, octet_length(ahead) = 100
        AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT doc_id, place, digits,
        bool_or(is_repeat) OVER (along ROWS 99 PRECEDING) AS cut,
        bool_or(is_repeat) OVER (along ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM repeats
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (cut) AS n_removed,
    count(*) FILTER (cut AND follows_cut IS NOT true) AS n_spans,
    sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT cut), '')))
        AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BOILERPLATE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents)
    )
), widespread AS (
    SELECT content, true AS cut
    FROM (SELECT DISTINCT content, source FROM lines WHERE content != '')
    GROUP BY content
    HAVING count(*) >= 5
)
SELECT doc_id, count(line)::INTEGER AS n_lines, count(cut)::INTEGER AS n_removed,
    CASE WHEN n_lines > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (cut IS NULL), '')
    END AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN widespread USING (content)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, one.n_shingles, other.doc_id, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT one.vec_id AS query_id, other.vec_id,
        coalesce(list_sum([x[1] * x[2] FOR x IN list_zip(one.vector, other.vector)]), 0) AS score
    FROM vectors one JOIN vectors other ON one.vec_id != other.vec_id
    WHERE one.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""
