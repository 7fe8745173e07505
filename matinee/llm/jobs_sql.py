"""DuckDB SQL reference queries for the corpus jobs that have exact results."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_TERM = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sized a USING (doc_id) JOIN sized b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM sized JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

REPEATED_PASSAGES = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM worded
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place, true AS removed
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1)
)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM worded LEFT JOIN placed USING (doc_id) LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""

BENCHMARK_CONTAMINATION = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, {_TERM}) AS words FROM documents
), windows AS (
    SELECT DISTINCT item_id, unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM (SELECT item_id, regexp_extract_all({_LOWERED}, {_TERM}) AS words FROM benchmark)
    WHERE len(words) > 0
), passages AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) + 1)]) AS phrase
    FROM worded JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
    FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""
