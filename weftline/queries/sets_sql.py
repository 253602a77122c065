"""DuckDB SQL reference implementations of the set queries, scoring every pair of records that share a token."""

from weftline.queries.fragments_sql import rounded_ratio_expr, overlap_ctes, terms_expr

_OVERLAP = overlap_ctes("left_sets", "right_sets")
_MAX_SIMILARITY = f"{_OVERLAP}, best AS (SELECT r_id, s_id, max(sim) AS sim FROM overlap GROUP BY ALL)"
_ORDERED = f"""{_OVERLAP},
held AS (
    SELECT *, count(*) OVER (PARTITION BY token) AS freq
    FROM (SELECT 'R' AS side, * FROM r UNION ALL SELECT 'S', * FROM s)),
ordered AS (SELECT *, row_number() OVER (PARTITION BY side, record ORDER BY freq, token) AS pos FROM held),
prefixes AS (SELECT * FROM ordered WHERE pos <= n - (4 * n + 4) // 5 + 1)"""

TOKEN_FREQUENCY = f"""
WITH {_ORDERED}
SELECT token, count(*) FILTER (side = 'R') AS freq_r, count(*) FILTER (side = 'S') AS freq_s, count(*) AS freq
FROM held GROUP BY token"""

ORDERED_TOKENS = f"""
WITH {_ORDERED}
SELECT side, record_id, count(*) AS n_tokens, string_agg(token, ',' ORDER BY pos) AS tokens
FROM ordered GROUP BY side, record, record_id
UNION ALL SELECT 'R', record_id, 0, '' FROM left_sets WHERE coalesce(len(list_distinct(tokens)), 0) = 0
UNION ALL SELECT 'S', record_id, 0, '' FROM right_sets WHERE coalesce(len(list_distinct(tokens)), 0) = 0"""

PREFIX_INDEX = f"WITH {_ORDERED} SELECT side, record_id, token, pos::INT AS pos, n AS n_tokens FROM prefixes"

PREFIX_FILTER_COST = f"""
WITH {_ORDERED},
per_token AS (
    SELECT threshold_pct, count(*) AS n, count(*) FILTER (side = 'R') * count(*) FILTER (side = 'S') AS meetings
    FROM (SELECT *, unnest(generate_series(30, 100, 10))::INT AS threshold_pct FROM ordered)
    WHERE pos <= n - (threshold_pct * n + 99) // 100 + 1 GROUP BY threshold_pct, token)
SELECT threshold_pct, sum(n)::BIGINT AS n_entries, sum(meetings)::BIGINT AS n_meetings,
       max(meetings) AS most_per_token
FROM per_token GROUP BY threshold_pct"""

CANDIDATE_PAIR_SCORES = f"""
WITH {_ORDERED},
candidates AS (
    SELECT a.record AS r_record, b.record AS s_record
    FROM prefixes a JOIN prefixes b USING (token) WHERE a.side = 'R' AND b.side = 'S')
SELECT r_id, s_id, max(sim) AS sim, max(sim) >= 0.8 AS is_match
FROM overlap SEMI JOIN candidates USING (r_record, s_record) GROUP BY r_id, s_id"""

TOKEN_ASSOCIATION_RULES = f"""
WITH {_OVERLAP}, held AS (SELECT record, token, count(*) OVER (PARTITION BY token) AS freq FROM r)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_both, count(*) / a.freq AS confidence,
       count(*) * (SELECT count(*) FROM left_sets) / (a.freq * b.freq) AS lift
FROM held a JOIN held b USING (record) WHERE a.token != b.token
GROUP BY a.token, b.token, a.freq, b.freq HAVING n_both >= 5 AND 2 * n_both >= a.freq"""

FREQUENT_TOKEN_SETS = f"""
WITH RECURSIVE {_OVERLAP},
needed AS (SELECT greatest(5, (count(*) + 99) // 100) FROM left_sets),
held AS (SELECT record, token FROM r QUALIFY count(*) OVER (PARTITION BY token) >= (FROM needed)),
subsets AS (
    SELECT record, [token] AS members FROM held
    UNION ALL
    SELECT record, list_append(members, token) FROM subsets JOIN held USING (record)
    WHERE len(members) < 4 AND token > members[-1])
SELECT array_to_string(members, ',') AS tokens, len(members)::INT AS n_tokens, count(*) AS support
FROM subsets GROUP BY members HAVING count(*) >= (FROM needed)"""

SIMILARITY_JOIN = f"WITH {_MAX_SIMILARITY} SELECT * FROM best WHERE sim >= 0.5"

SIMILARITY_SELF_JOIN = f"""
WITH {overlap_ctes("left_sets", "left_sets")}
SELECT r_id AS id_a, s_id AS id_b, max(sim) AS sim FROM overlap WHERE r_id < s_id AND sim >= 0.5 GROUP BY ALL"""

NEAREST_SETS = f"""
WITH {_MAX_SIMILARITY},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY r_id ORDER BY sim DESC, s_id)::INT AS place
    FROM best WHERE sim >= 0.5 QUALIFY place <= 3)
SELECT r_id, coalesce(place, 0) AS rank, s_id, sim
FROM (SELECT DISTINCT record_id AS r_id FROM left_sets) LEFT JOIN ranked USING (r_id)"""

THRESHOLD_SWEEP = f"""
WITH {_MAX_SIMILARITY}
SELECT threshold_pct, count(sim) AS n_pairs, count(DISTINCT r_id) AS n_left, count(DISTINCT s_id) AS n_right
FROM (SELECT unnest([50, 60, 70, 80, 90, 100]) AS threshold_pct) LEFT JOIN best ON sim >= threshold_pct / 100
GROUP BY threshold_pct"""

CONTAINMENT_JOIN = f"""
WITH {_OVERLAP}
SELECT r_id, s_id, max({rounded_ratio_expr("n_shared", "r_size")}) AS containment
FROM overlap GROUP BY r_id, s_id HAVING containment >= 0.8"""

WEIGHTED_SIMILARITY_JOIN = f"""
WITH {_ORDERED},
weighted AS (
    SELECT *, log10(((SELECT count(*) FROM left_sets) + (SELECT count(*) FROM right_sets)) / freq) AS weight
    FROM held),
totalled AS (SELECT *, sum(weight) OVER (PARTITION BY side, record) AS total FROM weighted WHERE weight > 0),
scores AS (
    SELECT a.record_id AS r_id, b.record_id AS s_id, sum(a.weight) / (a.total + b.total - sum(a.weight)) AS sim
    FROM totalled a JOIN totalled b USING (token) WHERE a.side = 'R' AND b.side = 'S'
    GROUP BY a.record, b.record, a.record_id, b.record_id, a.total, b.total)
SELECT r_id, s_id, max(sim) AS sim FROM scores WHERE round(sim, 6) >= 0.6 GROUP BY ALL"""

BASKET_SIMILARITY_JOIN = f"""
WITH baskets AS (SELECT l_orderkey AS record_id, list(l_partkey) AS tokens FROM lineitem GROUP BY ALL),
{overlap_ctes("baskets", "baskets")}
SELECT r_id AS order_a, s_id AS order_b, n_shared, sim FROM overlap WHERE r_id < s_id AND sim >= 0.5"""

DOCUMENT_SIMILARITY_JOIN = f"""
WITH term_sets AS (SELECT doc_id AS record_id, {terms_expr("text")} AS tokens FROM documents),
{overlap_ctes("term_sets", "term_sets")}
SELECT r_id AS doc_a, s_id AS doc_b, sim FROM overlap WHERE r_id < s_id AND sim >= 0.8"""
