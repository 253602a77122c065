"""DuckDB SQL reference implementations of the graph queries."""

from weftline.queries.fragments_sql import cycles_ctes, overlap_ctes

_GRAPH = """
edges AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src != dst),
vertices AS (
    SELECT DISTINCT unnest([src, dst]) AS vertex_id FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"""

GRAPH_VERTICES = f"WITH {_GRAPH} SELECT * FROM vertices"

VERTEX_DEGREES = f"""
WITH {_GRAPH}, mutual AS (SELECT * FROM edges INTERSECT SELECT dst, src FROM edges)
SELECT vertex_id,
       (SELECT count(*) FROM edges WHERE src = vertex_id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = vertex_id) AS in_degree,
       (SELECT count(*) FROM mutual WHERE src = vertex_id) AS mutual_degree
FROM vertices"""

SIMPLE_PATHS = f"""
WITH RECURSIVE {_GRAPH},
paths AS (
    SELECT vertex_id AS tip, [vertex_id] AS route FROM vertices
    UNION ALL
    SELECT dst, list_append(route, dst) FROM paths JOIN edges ON tip = src
    WHERE len(route) < 4 AND NOT list_contains(route, dst))
SELECT route[1] AS src, tip AS dst, len(route)::INT AS n_vertices, array_to_string(route, ',') AS vertices
FROM paths"""

LIST_CYCLES = f"""
WITH RECURSIVE {cycles_ctes("graph_edges", 4)}
SELECT route[1] AS start_id, array_to_string(route, ',') AS vertices FROM cycles WHERE k = 4"""

CYCLE_VERTEX_SETS = f"""
WITH RECURSIVE {cycles_ctes("graph_edges", 5)}
SELECT array_to_string(list_sort(route), ',') AS vertices, count(*) AS n_cycles
FROM cycles WHERE k = 5 GROUP BY ALL"""

COUNT_CYCLES = f"""
WITH RECURSIVE {cycles_ctes("graph_edges", 4)}
SELECT 4 AS k, count(DISTINCT list_sort(route)) AS n_cycles FROM cycles WHERE cycles.k = 4"""

CYCLE_CENSUS = f"""
WITH RECURSIVE {cycles_ctes("graph_edges", 6)}
SELECT k, count(DISTINCT route) AS n_cycles, count(DISTINCT list_sort(route)) AS n_vertex_sets,
       count(DISTINCT vertex) AS n_vertices
FROM (SELECT unnest([2, 3, 4, 5, 6]) AS k) LEFT JOIN (SELECT *, unnest(route) AS vertex FROM cycles) USING (k)
GROUP BY k"""

VERTEX_CYCLE_COUNTS = f"""
WITH RECURSIVE {cycles_ctes("graph_edges", 4)}
SELECT vertex_id, count(*) FILTER (k = 2) AS cycles_2, count(*) FILTER (k = 3) AS cycles_3,
       count(*) FILTER (k = 4) AS cycles_4, len(list_distinct(flatten(list(route)))) - 1 AS n_partners
FROM (SELECT *, unnest(route) AS vertex_id FROM cycles) GROUP BY vertex_id"""

EDGE_CYCLE_COUNTS = f"""
WITH RECURSIVE {cycles_ctes("graph_edges", 5)}
SELECT src, dst, count(*) AS n_cycles, min(k) AS shortest
FROM (SELECT k, unnest(route) AS src, unnest(route[2:] || route[:1]) AS dst FROM cycles WHERE k >= 3)
GROUP BY src, dst"""

TIME_ORDERED_CYCLES = """
WITH RECURSIVE
happenings AS (SELECT DISTINCT src, dst, epoch_us(created_at) AS t FROM graph_edges WHERE src != dst),
trips AS (
    SELECT [src] AS route, dst AS tip, t AS first_t, t AS last_t FROM happenings
    UNION ALL
    SELECT list_append(route, src), dst, first_t, t FROM trips JOIN happenings ON tip = src
    WHERE len(route) < 6 AND NOT list_contains(route, src) AND t > last_t AND t <= first_t + 86400000000)
SELECT array_to_string(route, ',') AS vertices, len(route)::INT AS k, count(*) AS n_trips,
       make_timestamp(min(first_t)) AS first_start
FROM trips WHERE len(route) >= 3 AND tip = route[1] GROUP BY route"""

_EVENTS = """
events AS (SELECT DISTINCT src, dst, epoch_us(created_at) AS t FROM graph_edges WHERE src != dst AND t IS NOT NULL),
spans AS (SELECT src, dst, min(t) AS first_t, max(t) AS last_t FROM events GROUP BY src, dst)"""

EDGE_PREDECESSORS = f"""
WITH {_EVENTS},
arrivals AS (SELECT dst, t, min(src) AS src FROM events GROUP BY dst, t)
SELECT e.src, e.dst, make_timestamp(e.t) AS created_at, a.src AS prev_src, make_timestamp(a.t) AS prev_created_at
FROM events e ASOF LEFT JOIN arrivals a ON e.src = a.dst AND e.t > a.t"""

EDGE_SPAN_OVERLAPS = f"""
WITH {_EVENTS}
SELECT a.src, dst, make_timestamp(a.first_t) AS first_created, make_timestamp(a.last_t) AS last_created,
       count(*) - 1 AS n_overlaps
FROM spans a JOIN spans b USING (dst) WHERE a.first_t <= b.last_t AND b.first_t <= a.last_t GROUP BY ALL"""

EDGE_NEAREST_RETURNS = f"""
WITH {_EVENTS}
SELECT e.src, e.dst, make_timestamp(e.t) AS created_at, make_timestamp(r.t) AS returned_at
FROM events e LEFT JOIN events r ON e.src = r.dst AND e.dst = r.src
QUALIFY row_number() OVER (PARTITION BY e.src, e.dst, e.t ORDER BY abs(e.t - r.t), r.t) = 1"""

VERTEX_PEAK_LOAD = f"""
WITH {_EVENTS},
loads AS (
    SELECT a.src, dst, a.first_t, count(*) AS n_active
    FROM spans a JOIN spans b USING (dst) WHERE a.first_t BETWEEN b.first_t AND b.last_t GROUP BY ALL)
SELECT dst AS vertex_id, count(*) AS n_edges, max(n_active) AS peak,
       make_timestamp(first(first_t ORDER BY n_active DESC, first_t)) AS peak_at
FROM loads GROUP BY dst"""

VERTEX_BUSY_PERIODS = f"""
WITH {_EVENTS},
marked AS (
    SELECT *, coalesce(first_t > max(last_t) OVER earlier, true) AS opens FROM spans
    WINDOW earlier AS (PARTITION BY dst ORDER BY first_t, src ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY dst ORDER BY first_t) AS period FROM marked)
SELECT dst AS vertex_id, make_timestamp(min(first_t)) AS opened_at, make_timestamp(max(last_t)) AS closed_at,
       count(*) AS n_edges
FROM numbered GROUP BY dst, period"""

EDGE_ORIGINS = f"""
WITH RECURSIVE chained AS MATERIALIZED ({EDGE_PREDECESSORS}),
traced AS (
    SELECT src, dst, created_at, src AS origin_src, dst AS origin_dst, created_at AS origin_created_at,
           0::BIGINT AS n_steps
    FROM chained WHERE prev_src IS NULL
    UNION ALL
    SELECT c.src, c.dst, c.created_at, origin_src, origin_dst, origin_created_at, n_steps + 1
    FROM traced p JOIN chained c ON (c.prev_src, c.src, c.prev_created_at) = (p.src, p.dst, p.created_at))
FROM traced"""

EDGE_SHARED_TIME = f"""
WITH {_EVENTS}
SELECT a.src, dst, make_timestamp(a.first_t) AS first_created, make_timestamp(a.last_t) AS last_created,
       sum(if(a.src = b.src, 0, least(a.last_t, b.last_t) - greatest(a.first_t, b.first_t))) / 1e6 AS shared_seconds
FROM spans a JOIN spans b USING (dst) WHERE a.first_t <= b.last_t AND b.first_t <= a.last_t GROUP BY ALL"""

_MICROS_PER_DAY = 86_400_000_000

VERTEX_DAILY_LOAD = f"""
WITH {_EVENTS},
days AS (SELECT dst, unnest(range(min(first_t) // {_MICROS_PER_DAY}, max(last_t) // {_MICROS_PER_DAY} + 1)) AS n FROM spans GROUP BY dst)
SELECT dst AS vertex_id, DATE '1970-01-01' + n::INT AS day,
       sum(greatest(least(last_t, (n + 1) * {_MICROS_PER_DAY}) - greatest(first_t, n * {_MICROS_PER_DAY}), 0)) / {_MICROS_PER_DAY} AS mean_load
FROM days JOIN spans USING (dst) GROUP BY dst, n"""

EDGE_UNFED_PERIODS = f"""
WITH {_EVENTS},
starts AS (
    SELECT src, dst, last_t, first_t AS t FROM spans
    UNION
    SELECT e.src, e.dst, e.last_t, f.last_t FROM spans e JOIN spans f ON f.dst = e.src AND f.last_t > e.first_t)
SELECT s.src, s.dst, make_timestamp(s.t) AS opened_at, make_timestamp(least(s.last_t, min(f.first_t))) AS closed_at
FROM starts s LEFT JOIN spans f ON f.dst = s.src AND f.last_t > s.t
GROUP BY s.src, s.dst, s.t, s.last_t HAVING opened_at < closed_at"""

DEAD_END_EDGES = f"""
WITH {_EVENTS}
SELECT src, dst, make_timestamp(first_t) AS first_created, make_timestamp(last_t) AS last_created
FROM spans a ANTI JOIN spans b ON b.src = a.dst AND a.first_t <= b.last_t AND b.first_t <= a.last_t"""

CONCURRENT_RELAYS = f"""
WITH {_EVENTS}
SELECT a.src, a.dst AS via, b.dst, make_timestamp(greatest(a.first_t, b.first_t)) AS opened_at,
       make_timestamp(least(a.last_t, b.last_t)) AS closed_at
FROM spans a JOIN spans b ON a.dst = b.src WHERE a.src != b.dst AND opened_at <= closed_at"""

CLUSTERING_COEFFICIENTS = f"""
WITH {_GRAPH},
links AS (SELECT * FROM edges UNION SELECT dst, src FROM edges),
corners AS (
    SELECT unnest([a.src, b.src, b.dst]) AS corner
    FROM links a JOIN links b ON a.dst = b.src SEMI JOIN links c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst),
counted AS (
    SELECT vertex_id, (SELECT count(*) FROM links WHERE src = vertex_id) AS degree,
           (SELECT count(*) FROM corners WHERE corner = vertex_id) AS n_triangles
    FROM vertices)
SELECT *, if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS coefficient FROM counted"""

SIMILAR_VERTICES = f"""
WITH {_GRAPH},
targets AS (SELECT src AS record_id, list(dst) AS tokens FROM edges GROUP BY src HAVING count(*) >= 4),
{overlap_ctes("targets", "targets")}
SELECT r_id AS vertex_a, s_id AS vertex_b, n_shared, sim FROM overlap WHERE r_id < s_id AND sim >= 0.5"""
