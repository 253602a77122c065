"""DuckDB SQL fragments shared by several reference queries."""

from weftline.queries.inputs import HISTORY_END

HISTORY_END_LITERAL = f"TIMESTAMPTZ '{HISTORY_END.isoformat()}'"


def terms_expr(text: str) -> str:
    """Return a SQL expression that tokenizes ``text`` into a list of lowercase terms."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), '[^ \r\n]+')"


def occurrences_ctes(relation: str) -> str:
    """Return the ``records`` and ``occurrences`` CTEs for a relation with ``doc_id`` and ``text`` columns."""
    return f"""
records AS MATERIALIZED (SELECT row_number() OVER () AS record, doc_id, {terms_expr("text")} AS terms FROM {relation}),
occurrences AS (SELECT record, doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM records)"""


def postings_ctes(relation: str) -> str:
    """Return the CTEs from :func:`occurrences_ctes` plus the derived ``dictionary`` and ``postings`` CTEs."""
    return f"""{occurrences_ctes(relation)},
dictionary AS (
    SELECT term, count(DISTINCT record) AS df, count(*) AS n_occurrences,
           log10((SELECT count(*) FROM records) / count(DISTINCT record)) AS idf
    FROM occurrences GROUP BY term),
postings AS (
    SELECT term, doc_id, count(*) AS tf, df, count(*) * idf AS weight
    FROM occurrences JOIN dictionary USING (term) GROUP BY term, doc_id, df, idf)"""


def words_expr(line: str) -> str:
    """Return a SQL expression that tokenizes ``line`` into a list of lowercase words."""
    separators = r"""[ \t-\r*$&#/"'',.:;?!\[\](){}<>~_-]"""
    tokens = f"regexp_split_to_array(lower(coalesce({line}, '')), '{separators}')"
    return f"list_filter({tokens}, lambda piece: regexp_matches(piece, '^[a-z]'))"


def pairs_ctes(relation: str) -> str:
    """Return the word co-occurrence CTEs ``lines``, ``places`` and ``pairs`` for a relation with a ``line`` column."""
    return f"""
lines AS MATERIALIZED (SELECT row_number() OVER () AS row_no, *, {words_expr("line")} AS words FROM {relation}),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM lines),
pairs AS (
    SELECT a.word AS w1, b.word AS w2, count(*) AS pair_count, count(DISTINCT row_no) AS n_lines,
           count(*) / sum(count(*)) OVER (PARTITION BY a.word) AS rel_freq
    FROM places a JOIN places b USING (row_no) WHERE a.pos < b.pos GROUP BY a.word, b.word)"""


def rounded_ratio_expr(numerator: str, denominator: str) -> str:
    """Return a SQL expression for the ratio of two counts, rounded half-up to six decimal places."""
    return (
        f"((2000000 * ({numerator}) + ({denominator})) // (2 * ({denominator}))) / 1e6"
    )


def cycles_ctes(graph: str, max_length: int) -> str:
    """Return the ``edges``, recursive ``walks`` and ``cycles`` CTEs. Each cycle starts at its smallest vertex id."""
    return f"""
edges AS (SELECT DISTINCT src, dst FROM {graph} WHERE src != dst),
walks AS (
    SELECT src AS head, dst AS tip, [src, dst] AS route FROM edges WHERE src < dst
    UNION ALL
    SELECT head, dst, list_append(route, dst) FROM walks JOIN edges ON tip = src
    WHERE len(route) < {max_length} AND dst > head AND NOT list_contains(route, dst)),
cycles AS (SELECT route, len(route)::INT AS k FROM walks JOIN edges ON tip = src AND head = dst)"""


def overlap_ctes(left: str, right: str) -> str:
    """Return the ``r``, ``s`` and ``overlap`` CTEs, giving the Jaccard similarity of record pairs that share a token."""
    tokens_cte_template = """AS MATERIALIZED (
    SELECT * EXCLUDE (tokens), len(list_distinct(tokens)) AS n, unnest(list_distinct(tokens)) AS token
    FROM (SELECT row_number() OVER () AS record, * FROM {}))"""
    return f"""
r {tokens_cte_template.format(left)},
s {tokens_cte_template.format(right)},
overlap AS (
    SELECT r.record AS r_record, s.record AS s_record, r.record_id AS r_id, s.record_id AS s_id, r.n AS r_size,
           count(*) AS n_shared, {rounded_ratio_expr("count(*)", "r.n + s.n - count(*)")} AS sim
    FROM r JOIN s USING (token) GROUP BY r.record, s.record, r.record_id, s.record_id, r.n, s.n)"""
