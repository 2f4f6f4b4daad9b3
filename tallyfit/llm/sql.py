"""Brute-force DuckDB reference queries for validating results on small tables."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_WORDS_NO_PUNCTUATION = (
    r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D[:punct:]]+')"
)
_LOWERED = (
    "translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERED_TEXT = _LOWERED.format(text="text")

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
),
judged AS (
    SELECT *, place + 20 <= n
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DEDUP = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(text=_LOWERED_TEXT)} AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM pairs
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reach(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {group})"

URL_FILTER = f"""
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parsed AS (
    SELECT page_id, {_LOWERED.format(text=_URL_PART.format(group=1))} AS host,
        {_URL_PART.format(group=2)} AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

_SHINGLES_NO_PUNCTUATION = f"""
    SELECT DISTINCT {{key}}, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS shingle
    FROM (SELECT {{key}}, {_WORDS_NO_PUNCTUATION.format(text=_LOWERED_TEXT)} AS words FROM {{table}}),
        range(1, 6) widths(width)
"""

DECONTAMINATION = f"""
WITH texts AS ({_SHINGLES_NO_PUNCTUATION.format(key="doc_id", table="documents")}),
items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM (
        {_SHINGLES_NO_PUNCTUATION.format(key="item_id", table="benchmark")} WHERE width = least(len(words), 5)
    )
),
leaks AS (
    SELECT doc_id, count(*) / n AS share FROM texts JOIN items USING (shingle)
    GROUP BY doc_id, item_id, n HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

_TOKENS = (
    r"regexp_extract_all(text, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+')"
)

FILL_IN_MIDDLE = f"""
WITH drawn AS (
    SELECT doc_id, text, {_TOKENS} AS tokens, len(tokens) AS n,
        [('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN text = '' OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
            WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
),
parts AS (
    SELECT *, coalesce(array_to_string(tokens[1:low], ''), '') AS prefix,
        coalesce(array_to_string(tokens[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(tokens[high + 1:n], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    IF(form = 'plain', NULL, length(prefix)) AS prefix_chars,
    IF(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN text
        WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        ELSE concat('<S>', suffix, '<P>', prefix, '<M>', middle) END) AS output_sha256,
    sha256(text) AS restored_sha256
FROM parts
"""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)
        / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM pairs QUALIFY rank <= 5
"""

_CLAUSES = rf"regexp_split_to_array({_LOWERED_TEXT}, '[.,;:!?\x0A-\x0D]')"

PHRASE_COLLOCATIONS = f"""
WITH clauses AS (
    SELECT lang, {_WORDS.format(text="clause")} AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest({_CLAUSES}) AS clause FROM documents)
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang,
            unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
        FROM clauses, range(1, 4) widths(width)
    )
    GROUP BY ALL
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
longer AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3
),
cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k FROM candidates c
    ANTI JOIN longer o ON o.lang = c.lang AND o.words = c.words AND 100 * o.a >= 50 * c.a
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""
