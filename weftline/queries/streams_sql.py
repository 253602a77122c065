"""DuckDB SQL batch queries that compute the expected final results of the streaming jobs."""

from weftline.queries.fragments_sql import overlap_ctes, pairs_ctes, postings_ctes

_DISTINCT_LINES = pairs_ctes("(SELECT DISTINCT * FROM text_lines)")

STREAM_INDEX_UPDATES = f"WITH {postings_ctes('corpus_docs')} SELECT * FROM postings"

STREAM_RELATIVE_FREQUENCY = (
    f"WITH {_DISTINCT_LINES} SELECT w1, w2, pair_count, rel_freq FROM pairs"
)

STREAM_TRENDING_WORDS = f"""
WITH {_DISTINCT_LINES},
daily AS (
    SELECT make_timestamp(epoch_us(written_at))::DATE AS day, word, count(*) AS n
    FROM places JOIN lines USING (row_no) WHERE epoch_us(arrived_at) - epoch_us(written_at) <= 86400000000
    GROUP BY ALL)
SELECT a.day, a.word, a.n AS n_today, coalesce(b.n, 0) AS n_before
FROM daily a LEFT JOIN daily b ON a.word = b.word AND a.day = b.day + 1
WHERE n_today >= 5 AND n_today >= 3 * n_before"""

STREAM_EDGE_TABLE = """
SELECT src, dst, count(DISTINCT edge_id) AS n_events, make_timestamp(epoch_us(min(created_at))) AS first_created,
       make_timestamp(epoch_us(max(created_at))) AS last_created
FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""

STREAM_CYCLE_ALERTS = """
WITH edges AS (SELECT src, dst, epoch_us(min(arrived_at)) AS t FROM graph_edges WHERE src != dst GROUP BY ALL)
SELECT a.src AS v1, b.src AS v2, c.src AS v3, make_timestamp(greatest(a.t, b.t, c.t)) AS closed_at
FROM edges a JOIN edges b ON a.dst = b.src JOIN edges c ON b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src"""

STREAM_SIMILARITY_JOIN = f"""
WITH {overlap_ctes("left_sets", "right_sets")}
SELECT DISTINCT r_id, s_id, sim, make_timestamp(greatest(r_time, s_time)) AS matched_at
FROM overlap
JOIN (SELECT DISTINCT record AS r_record, epoch_us(arrived_at) AS r_time FROM r) USING (r_record)
JOIN (SELECT DISTINCT record AS s_record, epoch_us(arrived_at) AS s_time FROM s) USING (s_record)
WHERE sim >= 0.5 AND abs(r_time - s_time) <= 2 * 86400000000"""

_MICROS_PER_HOUR = 3_600_000_000
_ON_TIME_RATINGS = f"""
ratings AS (
    SELECT DISTINCT rating_id, user_id, item_id, epoch_us(rated_at) AS t FROM user_ratings
    WHERE epoch_us(arrived_at) - t BETWEEN 0 AND {24 * _MICROS_PER_HOUR})"""


def _session_ctes(key: str, gap_micros: int) -> str:
    """Build CTEs ending in ``runs``: sessions of on-time ratings per ``key``, split at gaps over ``gap_micros``."""
    return f"""{_ON_TIME_RATINGS},
marked AS (SELECT *, t - lag(t, 1, t) OVER (PARTITION BY {key} ORDER BY t) > {gap_micros} AS is_new FROM ratings),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY {key} ORDER BY t) AS run FROM marked),
runs AS (SELECT {key}, min(t) AS first_t, max(t) AS last_t, count(*) AS n_ratings FROM numbered GROUP BY {key}, run)"""


STREAM_RATING_SESSIONS = f"""
WITH {_session_ctes("user_id", _MICROS_PER_HOUR // 2)}
SELECT user_id, make_timestamp(first_t) AS first_rated, make_timestamp(last_t) AS last_rated, n_ratings
FROM runs WHERE user_id IS NOT NULL"""

STREAM_SILENT_ITEMS = f"""
WITH {_session_ctes("item_id", 48 * _MICROS_PER_HOUR)}
SELECT item_id, make_timestamp(last_t) AS last_rated, make_timestamp(last_t + {48 * _MICROS_PER_HOUR}) AS alert_at, n_ratings
FROM runs WHERE last_t + {48 * _MICROS_PER_HOUR} < (SELECT max(t) FROM ratings)"""

STREAM_UNANSWERED_EDGES = f"""
WITH timely AS (
    SELECT DISTINCT src, dst, epoch_us(created_at) AS t, t + {24 * _MICROS_PER_HOUR} AS due FROM graph_edges
    WHERE src != dst AND epoch_us(arrived_at) - t BETWEEN 0 AND {24 * _MICROS_PER_HOUR})
SELECT src, dst, make_timestamp(t) AS created_at, make_timestamp(due) AS due_at
FROM timely e
WHERE due < (SELECT max(t) FROM timely)
  AND NOT EXISTS (FROM timely a WHERE a.src = e.dst AND a.dst = e.src AND a.t BETWEEN e.t AND e.due)"""

STREAM_EDGE_PREDECESSORS = f"""
WITH timely AS (
    SELECT DISTINCT src, dst, epoch_us(created_at) AS t FROM graph_edges
    WHERE src != dst AND epoch_us(arrived_at) - t BETWEEN 0 AND {24 * _MICROS_PER_HOUR}),
arrivals AS (SELECT dst, t, min(src) AS src FROM timely GROUP BY dst, t)
SELECT e.src, e.dst, make_timestamp(e.t) AS created_at, a.src AS prev_src, make_timestamp(a.t) AS prev_created_at
FROM timely e ASOF LEFT JOIN arrivals a ON e.src = a.dst AND e.t > a.t"""

STREAM_RATING_WINDOWS = f"""
WITH ratings AS (
    SELECT DISTINCT rating_id, item_id, stars, epoch_us(rated_at) AS t FROM user_ratings
    WHERE stars BETWEEN 1 AND 5 AND epoch_us(arrived_at) - t BETWEEN 0 AND {24 * _MICROS_PER_HOUR}),
placed AS (SELECT *, (t // {24 * _MICROS_PER_HOUR} - unnest(range(7))) * {24 * _MICROS_PER_HOUR} AS opening FROM ratings)
SELECT item_id, make_timestamp(opening) AS opened_at, make_timestamp(opening + {7 * 24 * _MICROS_PER_HOUR}) AS closed_at,
       count(*) AS n_ratings, min(stars) AS min_stars, max(stars) AS max_stars, avg(stars) AS mean_stars
FROM placed GROUP BY item_id, opening"""
