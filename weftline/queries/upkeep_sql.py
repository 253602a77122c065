"""DuckDB reference queries that recompute the expected validation results and stored tables from scratch."""

from weftline.queries.fragments_sql import (
    HISTORY_END_LITERAL,
    cycles_ctes,
    occurrences_ctes,
    overlap_ctes,
    postings_ctes,
    terms_expr,
)

CLASSIFIED_LINES = r"""
WITH raw AS (
    SELECT 'docs' AS kind, * FROM doc_files
    UNION ALL BY NAME SELECT 'edges' AS kind, * FROM edge_files
    UNION ALL BY NAME SELECT 'sets' AS kind, * FROM set_files),
cut AS (
    SELECT *, regexp_replace(line, '\r$', '') AS content, string_split(rtrim(content, ' '), ' ') AS fields,
           [if(regexp_full_match(f, '[+-]?[0-9]+'), try_cast(f AS BIGINT), NULL) FOR f IN fields] AS numbers
    FROM raw)
SELECT *, CASE
    WHEN fields = [''] THEN 'blank'
    WHEN kind = 'docs' AND fields[1] = '' THEN 'no_id'
    WHEN kind = 'edges' AND len(fields) < 3 THEN 'too_few_fields'
    WHEN kind = 'edges' AND list_count(numbers[2:3]) < 2 THEN 'bad_number'
    WHEN kind = 'sets' AND list_count(numbers) < len(numbers) THEN 'bad_number'
    ELSE 'ok' END AS status
FROM cut"""

INPUT_FILE_REPORT = f"""
SELECT kind, file_name, status, count(*) AS n_lines, min(line_id) AS first_line_id
FROM ({CLASSIFIED_LINES}) GROUP BY ALL"""

_EDITED_DOCS = """
winners AS (
    SELECT * FROM doc_edits WHERE edit_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY edited_at DESC, edit_id DESC) = 1),
edited AS (
    SELECT doc_id, text FROM corpus_docs ANTI JOIN winners USING (doc_id)
    UNION ALL SELECT doc_id, text FROM winners WHERE edit_kind = 'put')"""

INDEX_UPSERT = f"WITH {_EDITED_DOCS}, {postings_ctes('edited')} SELECT term, doc_id, tf, weight FROM postings"

_RECORD_POSTINGS = (
    "SELECT term, doc_id, count(*) AS tf FROM occurrences GROUP BY record, term, doc_id"
)

INDEX_CHANGE_SET = f"""
WITH {_EDITED_DOCS},
before AS (WITH {occurrences_ctes("corpus_docs")} {_RECORD_POSTINGS}),
after AS (WITH {occurrences_ctes("edited")} {_RECORD_POSTINGS})
SELECT *, count(*) AS n_copies
FROM (SELECT *, 'added' AS change FROM (FROM after EXCEPT ALL FROM before)
      UNION ALL SELECT *, 'removed' FROM (FROM before EXCEPT ALL FROM after))
GROUP BY ALL"""

DOCUMENT_VERSIONS = """
WITH changes AS (
    SELECT * FROM doc_edits WHERE edit_kind IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id, edited_at ORDER BY edit_id DESC) = 1)
SELECT doc_id, edit_id, text, edited_at AS valid_from,
       lead(edited_at) OVER (PARTITION BY doc_id ORDER BY edited_at) AS valid_to
FROM changes QUALIFY edit_kind = 'put'
UNION ALL
SELECT doc_id, NULL, text, NULL, (SELECT min(edited_at) FROM changes c WHERE c.doc_id = d.doc_id) FROM corpus_docs d"""

DOCUMENT_FREQUENCY_HISTORY = f"""
WITH held AS (SELECT unnest(list_distinct({terms_expr("text")})) AS term, * FROM ({DOCUMENT_VERSIONS})),
steps AS (
    SELECT term, valid_from AS changed_at, 1 AS step FROM held
    UNION ALL SELECT term, valid_to, -1 FROM held WHERE valid_to IS NOT NULL)
SELECT *, (sum(growth) OVER (PARTITION BY term ORDER BY changed_at NULLS FIRST))::BIGINT AS df
FROM (SELECT term, changed_at, sum(step)::BIGINT AS growth FROM steps GROUP BY ALL) WHERE growth != 0"""

_VERTEX_SETS = """
SELECT array_to_string(list_sort(route), ',') AS vertices, count(*) AS n_cycles
FROM cycles WHERE k = 4 GROUP BY ALL"""

CYCLE_TABLE_UPDATE = f"""
WITH old_edges AS (SELECT * FROM graph_edges WHERE arrived_at < {HISTORY_END_LITERAL})
SELECT * FROM (WITH RECURSIVE {cycles_ctes("graph_edges", 4)} {_VERTEX_SETS})
ANTI JOIN (WITH RECURSIVE {cycles_ctes("old_edges", 4)} {_VERTEX_SETS}) USING (vertices)"""

_CURRENT_SETS = """(
    SELECT record_id, flatten(list(tokens)) AS tokens
    FROM (SELECT * FROM {} QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY record_id)) GROUP BY record_id)"""

SIMILAR_PAIRS_UPSERT = f"""
WITH {overlap_ctes(_CURRENT_SETS.format("left_sets"), _CURRENT_SETS.format("right_sets"))}
SELECT r_id, s_id, sim FROM overlap WHERE sim >= 0.5"""

EXACT_ARRIVAL_DELAYS = """
WITH delays AS (
    SELECT make_timestamp(epoch_us(arrived_at))::DATE AS day,
           floor((epoch_us(arrived_at) - epoch_us(created_at)) / 1e6)::BIGINT AS delay
    FROM graph_edges WHERE delay IS NOT NULL),
days AS (SELECT day, count(*) AS n_rows, list(delay ORDER BY delay) AS rising FROM delays GROUP BY day)
SELECT day, percentile, n_rows, rising[(percentile * n_rows + 99) // 100] AS delay_seconds
FROM days, unnest([50, 90, 95, 99]) AS wanted(percentile)"""
