"""Reference implementations of selected corpus jobs in DuckDB SQL over the input tables.

The queries are written for clarity, not for scale. Tests compare the job outputs against them.
"""

# Reference for the counts and base rules of `queries.rule_verdicts`.
RULE_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER later, lead(word, 2) OVER later] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Reference for the sizes and targets of `queries.source_mixture`, using water-filling. Each source
# gives a candidate level, assuming all sources with less capacity per unit weight are saturated.
# The actual level is the maximum candidate.
MIXTURE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
proposals AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER tighter - source_size))
        / (sum(weight) OVER () - sum(weight) OVER tighter + weight) AS level
    FROM sources
    WINDOW tighter AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(3 * source_size, weight * (SELECT max(level) FROM proposals))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Reference for `queries.embedding_groups` at perfect recall, comparing all pairs of vectors.
EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(part), false) FOR part IN embedding])
        AND list_bool_or([part != 0 FOR part IN embedding])
),
links AS (
    SELECT one.vec_id, other.vec_id AS neighbour
    FROM usable AS one JOIN usable AS other ON one.vec_id != other.vec_id
    WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (vec_id) WHERE origin < neighbour
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(origin) AS component_id,
    vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

# Reference for `queries.top_collocations`, counting every phrase.
TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS (
    SELECT lang, words, count(*) AS a FROM (
        SELECT lang, unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS words
        FROM pieces, range(1, 4) AS sizes(size)
    ) GROUP BY ALL
),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND a >= 10),
absorbing AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
),
scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.a, head.a AS l,
        rest.a AS r, (1000000::HUGEINT * whole.a * whole.a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1:]
    ANTI JOIN absorbing AS longer
        ON longer.lang = whole.lang AND longer.words = whole.words AND 2 * longer.a >= whole.a
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""

# Reference for `queries.archived_pages`, computed without writing archives. Every five hex digits
# of the digest convert to four base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + (
            (('0x' || substr(sha1(payload), i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31
        )] FOR i IN range(32)
    ], '') AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM payloads
"""
