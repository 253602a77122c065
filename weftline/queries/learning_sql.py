"""DuckDB SQL reference implementations of the deterministic models."""

from weftline.queries.fragments_sql import HISTORY_END_LITERAL, pairs_ctes

CURRENT_RATINGS = f"""
SELECT user_id, item_id, stars, rated_at < {HISTORY_END_LITERAL} AS trains
FROM user_ratings WHERE user_id IS NOT NULL AND stars BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating_id DESC) = 1"""

_SIMILARITIES = """
centred AS (SELECT user_id, item_id, stars - avg(stars) OVER (PARTITION BY item_id) AS part FROM known),
unit AS (
    SELECT *, sqrt(sum(part * part) OVER (PARTITION BY item_id)) AS norm FROM centred QUALIFY norm > 0),
similarities AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
           round(sum(a.part * b.part) / (a.norm * b.norm), 6) AS sim
    FROM unit a JOIN unit b USING (user_id) WHERE a.item_id != b.item_id
    GROUP BY a.item_id, b.item_id, a.norm, b.norm HAVING n_common >= 3 AND sim > 0)"""

ITEM_NEIGHBOURS = f"""
WITH known AS ({CURRENT_RATINGS}), {_SIMILARITIES}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbour_id)::INT AS rank,
       neighbour_id, n_common, sim
FROM similarities QUALIFY rank <= 10"""

ITEM_BASED_PREDICTIONS = f"""
WITH ratings AS ({CURRENT_RATINGS}), known AS (FROM ratings WHERE trains), {_SIMILARITIES},
nearest AS (
    SELECT w.user_id, w.item_id, sim, part
    FROM ratings w JOIN similarities USING (item_id)
    JOIN centred c ON c.user_id = w.user_id AND c.item_id = neighbour_id
    WHERE NOT trains
    QUALIFY row_number() OVER (PARTITION BY w.user_id, w.item_id ORDER BY sim DESC, neighbour_id) <= 10)
SELECT user_id, item_id, stars, count(sim)::INT AS n_neighbours,
       if(count(sim) > 0, least(5, greatest(1, item_mean + sum(sim * part) / sum(sim))),
          coalesce(item_mean, (SELECT avg(stars) FROM known))) AS predicted
FROM ratings
LEFT JOIN (SELECT item_id, avg(stars) AS item_mean FROM known GROUP BY item_id) USING (item_id)
LEFT JOIN nearest USING (user_id, item_id)
WHERE NOT trains GROUP BY user_id, item_id, stars, item_mean"""

NEXT_WORD_MODEL = f"""
WITH {pairs_ctes("text_lines")},
cases AS (
    SELECT written_at, word, lag(word) OVER in_line AS one_word,
           lag(word, 2) OVER in_line || ' ' || lag(word) OVER in_line AS two_words
    FROM places JOIN lines USING (row_no) WINDOW in_line AS (PARTITION BY row_no ORDER BY pos) QUALIFY pos > 1),
model AS (
    SELECT context, word
    FROM (SELECT unnest([one_word, two_words]) AS context, word FROM cases WHERE written_at < {HISTORY_END_LITERAL})
    GROUP BY context, word QUALIFY row_number() OVER (PARTITION BY context ORDER BY count(*) DESC, word) = 1),
judged AS (
    SELECT written_at, coalesce(a.word, b.word) = cases.word AS is_correct
    FROM cases LEFT JOIN model a ON a.context = two_words LEFT JOIN model b ON b.context = one_word
    WHERE written_at >= {HISTORY_END_LITERAL})
SELECT make_timestamp(epoch_us(written_at))::DATE AS day, count(*) AS n_cases, count(is_correct) AS n_predicted,
       count(*) FILTER (is_correct) AS n_correct, n_correct / n_cases AS accuracy
FROM judged GROUP BY day"""

RATING_RECENT_FEATURES = """
SELECT *, count(*) OVER week AS n_recent, min(stars) OVER week AS lowest, max(stars) OVER week AS highest,
       avg(stars) OVER week AS mean
FROM (SELECT DISTINCT rating_id, item_id, stars, rated_at FROM user_ratings WHERE stars BETWEEN 1 AND 5)
WINDOW week AS (
    PARTITION BY item_id ORDER BY epoch_us(rated_at) RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)"""
