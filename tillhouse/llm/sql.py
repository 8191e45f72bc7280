"""DuckDB statements of what SQL can say about the corpus queries. Tests compare the two."""

URL_RULE_MATCHES = """
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM addresses a
LEFT JOIN rules r ON suffix('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
GROUP BY page_id, a.host, a.path
"""

LICENSE_PHRASE_PLACES = r"""
WITH phrases(label, phrase) AS (
    VALUES ('cc-by', ['cc', 'by']), ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
), texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), following_words AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS ahead
    FROM numbered
), found AS (
    SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS named
    FROM following_words JOIN phrases ON ahead[1:len(phrase)] = phrase
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(named, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT doc_id, text_sha256, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
               AS keep_id
    FROM digests
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""
