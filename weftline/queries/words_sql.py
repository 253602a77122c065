"""DuckDB reference queries for word co-occurrence."""

from weftline.queries.fragments_sql import overlap_ctes, pairs_ctes

_PAIRS = pairs_ctes("text_lines")
_DOCUMENT_LINES = pairs_ctes(
    r"""(
    SELECT doc_id, unnest(cut) AS line, generate_subscripts(cut, 1) AS line_no
    FROM (SELECT doc_id, regexp_split_to_array(text, '\r\n|\r|\n') AS cut FROM documents))"""
)

LINE_WORDS = f"""
WITH {_DOCUMENT_LINES}
SELECT doc_id, line_no::INT AS line_no, len(words)::INT AS n_words, array_to_string(words, ' ') AS words
FROM lines WHERE len(words) > 0"""

WORD_MARGINALS = f"""
WITH {_DOCUMENT_LINES}
SELECT word AS w1, sum(n - pos)::BIGINT AS total
FROM places JOIN (SELECT row_no, len(words) AS n FROM lines) USING (row_no) GROUP BY word HAVING total > 0"""

WORD_PAIR_COUNTS = f"WITH {_PAIRS} SELECT w1, w2, pair_count, n_lines FROM pairs"

RELATIVE_FREQUENCY = f"WITH {_PAIRS} SELECT w1, w2, rel_freq FROM pairs"

TOP_FOLLOWERS = f"""
WITH {_PAIRS}
SELECT w1, row_number() OVER likeliest::INT AS rank, w2, rel_freq, sum(rel_freq) OVER likeliest AS cum_freq
FROM pairs WINDOW likeliest AS (PARTITION BY w1 ORDER BY pair_count DESC, w2) QUALIFY rank <= 5"""

WINDOW_COOCCURRENCE = f"""
WITH {_PAIRS}
SELECT least(a.word, b.word) AS w1, greatest(a.word, b.word) AS w2, count(*) AS pair_count,
       sum(1 / (b.pos - a.pos)) AS weight
FROM places a JOIN places b USING (row_no) WHERE b.pos - a.pos BETWEEN 1 AND 5 GROUP BY ALL"""

WORD_ASSOCIATION = f"""
WITH {_PAIRS},
compared AS (
    SELECT *, pair_count * sum(pair_count) OVER () AS seen,
           sum(pair_count) OVER (PARTITION BY w1) * sum(pair_count) OVER (PARTITION BY w2) AS by_chance
    FROM pairs)
SELECT w1, w2, pair_count, log2(seen / by_chance) AS pmi
FROM compared WHERE pair_count >= 5 AND seen >= 2 * by_chance"""

NGRAM_FREQUENCIES = f"""
WITH {_PAIRS},
runs AS (
    SELECT unnest([1, 2, 3]) AS n, unnest(['', one_back, two_back || ' ' || one_back]) AS context, word
    FROM (
        SELECT word, lag(word, 1) OVER in_line AS one_back, lag(word, 2) OVER in_line AS two_back
        FROM places WINDOW in_line AS (PARTITION BY row_no ORDER BY pos)))
SELECT n, context, word, count(*) AS n_occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY context) AS rel_freq
FROM runs WHERE context IS NOT NULL GROUP BY n, context, word QUALIFY n_occurrences >= 2"""

SIMILAR_WORDS = f"""
WITH {_PAIRS},
bigrams AS (
    SELECT a.word AS x, b.word AS y, count(*) AS c
    FROM places a JOIN places b ON a.row_no = b.row_no AND a.pos + 1 = b.pos GROUP BY ALL),
typical AS (
    SELECT * FROM bigrams
    QUALIFY c >= 2 AND c * sum(c) OVER () >= 8 * sum(c) OVER (PARTITION BY x) * sum(c) OVER (PARTITION BY y)),
next_words AS (SELECT x AS record_id, list(y) AS tokens FROM typical GROUP BY x HAVING count(*) >= 2),
{overlap_ctes("next_words", "next_words")}
SELECT r_id AS word_a, s_id AS word_b, n_shared, sim FROM overlap WHERE r_id < s_id AND sim >= 0.5"""
