"""DuckDB reference queries for corpus results expressible in plain SQL. Not designed to scale."""

ARCHIVED_PAGES = """
    WITH captures AS (
        SELECT page_id, url, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
               max(page_id) OVER (PARTITION BY payload) AS original,
               payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
        FROM (SELECT page_id, url, coalesce(html, '') AS payload FROM pages))
    SELECT page_id, payload_bytes, payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, original, NULL) AS refers_to, coalesce(url, 'about:blank') AS url
    FROM captures"""

DUPLICATE_DOCUMENTS = r"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT row_number() OVER () AS node, doc_id, list_distinct(
            [concat_ws(' ', three[1], three[2], three[3])
             FOR three IN list_zip(words, words[2:], words[3:])[:greatest(1, len(words) - 2)]]
            ) AS shingles
        FROM worded),
    members AS (SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT one.node, other.node AS partner
        FROM members one JOIN members other USING (shingle)
        GROUP BY one.node, other.node, one.size, other.size
        HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
    reached(node, other_id) AS (
        SELECT node, doc_id FROM sets
        UNION SELECT partner, other_id FROM reached JOIN links USING (node))
    SELECT doc_id, len(shingles) AS n_shingles, component_id,
           doc_id IS NOT DISTINCT FROM component_id AS kept
    FROM sets
    JOIN (SELECT node, min(other_id) AS component_id FROM reached GROUP BY node) USING (node)"""

# Assumes each conversation fits in one part and contains no special tokens. The order of turns
# with the same turn number is nondeterministic.
CHAT_EXAMPLES = """
    WITH turns AS (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role,
               coalesce(text, '') || '<|im_end|>' AS body
        FROM conversations),
    speakers(talk, participant) AS (
        SELECT DISTINCT conv_id, role FROM turns WHERE role <> 'system'),
    lines AS (
        SELECT *, role = participant AS is_own,
               '<|im_start|>' || CASE role WHEN participant THEN 'assistant'
                   WHEN 'system' THEN 'system' ELSE 'user name=' || role END
                   || chr(10) || body || chr(10) AS line
        FROM turns LEFT JOIN speakers ON talk IS NOT DISTINCT FROM conv_id),
    ended AS (
        SELECT *, sum(length(line)) OVER so_far::BIGINT - 1 AS stop
        FROM lines WINDOW so_far AS (PARTITION BY conv_id, participant ORDER BY turn))
    SELECT conv_id, 0::BIGINT AS part, participant, string_agg(line, '' ORDER BY turn) AS text,
           coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY turn)
                    FILTER (is_own), []) AS mask,
           count(*) AS n_turns, sum(if(is_own, length(body), 0))::BIGINT AS n_masked
    FROM ended GROUP BY conv_id, participant"""
