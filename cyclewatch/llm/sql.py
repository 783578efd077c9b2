"""DuckDB SQL reference implementations of the corpus queries, for independent validation. Not designed to scale."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS nth FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY nth ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY nth <= greatest(length - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT own, other
    FROM (
        SELECT a.doc_id AS own, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = own
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON own = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes
JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

PAGES_WITHOUT_BOILERPLATE = r"""
WITH marked_up AS (
    SELECT page_id,
        lower(regexp_extract(trim(url), '^(?:[^/]*//)?(?:[^/?#]*@)?([^/?#:]*)', 1)) AS authority,
        regexp_replace(
            regexp_replace(html, '(?is)<script\b.*?(</script>|$)|<style\b.*?(</style>|$)|<!--.*?(-->|$)', '', 'g'),
            '(?i)</?(title|p|div|br|li|ul|ol|nav|h[1-6]|header|footer|article|section|aside|table|tr|pre)\b[^<>]*>',
            chr(10), 'g'
        ) AS body
    FROM pages
), sites AS (
    SELECT page_id, body, nullif(regexp_replace(authority, '^www\.|\.$', '', 'g'), '') AS host,
        count(*) OVER (PARTITION BY host) AS host_pages,
        regexp_replace(body, '<[^<>]*>', '', 'g')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', chr(39))
            .replace('&nbsp;', chr(160)).replace('&middot;', '·').replace('&copy;', '©').replace('&amp;', '&')
            .string_split(chr(10)) AS lines
    FROM marked_up
), lines AS (
    SELECT page_id, host, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS nth FROM sites
), counted AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13) || chr(160)) AS bare,
        count(DISTINCT page_id) OVER (PARTITION BY host, bare) AS line_pages
    FROM lines
    WHERE line <> ''
), judged AS (
    SELECT page_id, line, nth, bare <> '' AND line_pages >= 2 AND 100 * line_pages > 8 * host_pages AS repeated
    FROM counted
)
SELECT page_id, host,
    if(body IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY nth) FILTER (NOT repeated), '')) AS text,
    (count(*) FILTER (repeated))::INTEGER AS removed_lines
FROM sites
LEFT JOIN judged USING (page_id)
GROUP BY page_id, host, body
"""

# The deterministic part of the data mix: per-source targets, without random sampling.
MIX_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized
    GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * coalesce(sum(source_size) OVER fuller, 0))
        / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized
JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Ground truth for the approximate nearest neighbour search.
EXACT_NEIGHBOURS = """
SELECT query.vec_id AS query_id, other.vec_id,
    list_cosine_similarity(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings query
JOIN embeddings other ON query.vec_id % 50 = 0 AND query.vec_id <> other.vec_id
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id) <= 5
"""

# Exact benchmark matches: the minimum that decontamination must detect.
VERBATIM_LEAKS = "SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)"
