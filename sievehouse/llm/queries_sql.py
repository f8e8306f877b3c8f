"""DuckDB SQL references for the exact (non-approximate) parts of the corpus queries, used in tests.

Each returns a subset of the corresponding query's columns.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_MEASURES = f"""
WITH docs AS (
    SELECT doc_id, {_TEXT} AS body, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
           [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       CAST(coalesce(list_sum([length(word) FOR word IN words]), 0) AS BIGINT) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""

_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, row_number() OVER () AS item_row, {_NORMALIZED_WORDS} AS words, least(10, len(words)) AS width
    FROM benchmark
),
item_windows AS (
    SELECT item_id, item_row, width, unnest(range(1, len(words) - width + 2)) AS item_place,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM docs, (SELECT DISTINCT width FROM item_windows)
),
hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS word
    FROM doc_windows JOIN item_windows USING (run)
),
chained AS (
    SELECT doc_id, item_row, width, place, place - item_place AS shift,
           place - row_number() OVER (PARTITION BY doc_id, item_row, place - item_place ORDER BY place) AS chain
    FROM doc_windows JOIN item_windows USING (run)
),
matches AS (
    SELECT doc_id, count(*) + width - 1 AS longest_words, min(place) - 1 AS longest_start
    FROM chained GROUP BY doc_id, item_row, width, shift, chain
),
longest AS (SELECT DISTINCT ON (doc_id) * FROM matches ORDER BY doc_id, longest_words DESC, longest_start DESC),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated, longest_words, longest_start
FROM docs LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

BENCHMARK_SEARCH = f"""
WITH occurrences AS (SELECT doc_id, unnest({_NORMALIZED_WORDS}) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM occurrences GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM occurrences GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, corpus GROUP BY term, docs
),
norms AS (SELECT doc_id, 10 + (90 * n * docs) // terms AS m FROM lengths, corpus),
asked AS (SELECT DISTINCT item_id, unnest({_NORMALIZED_WORDS}) AS term FROM benchmark),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS run
    FROM placed
),
judged AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeated FROM windows),
marked AS (
    SELECT doc_id, word, place, bool_or(repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
),
cut AS (
    SELECT doc_id, count(*) FILTER (removed) AS gone, string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(gone, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM docs LEFT JOIN cut USING (doc_id)
"""
