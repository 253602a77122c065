"""DuckDB SQL reference implementations of the indexing and search queries."""

from weftline.queries.fragments_sql import (
    rounded_ratio_expr,
    occurrences_ctes,
    postings_ctes,
    terms_expr,
)

_OCCURRENCES = occurrences_ctes("corpus_docs")
_POSTINGS = postings_ctes("corpus_docs")
_SEARCH_TERMS = f"sought AS (SELECT DISTINCT search_id, unnest({terms_expr('text')}) AS term FROM saved_searches)"
_TOP_HITS = """
best_hits AS (
    SELECT search_id,
           row_number() OVER (PARTITION BY search_id ORDER BY round(sum(weight), 6) DESC, doc_id)::INT AS rank,
           doc_id, count(*)::INT AS n_matched, sum(weight) AS score
    FROM sought JOIN postings USING (term) GROUP BY search_id, doc_id QUALIFY rank <= 10)"""

DOCUMENT_TERMS = (
    f"WITH {_OCCURRENCES} SELECT doc_id, pos::INT AS pos, term FROM occurrences"
)

TERM_FREQUENCY = f"WITH {_OCCURRENCES} SELECT term, doc_id, count(*) AS tf FROM occurrences GROUP BY ALL"

DOCUMENT_FREQUENCY = f"WITH {_POSTINGS} SELECT term, df FROM dictionary"

CORPUS_SIZE = "SELECT count(*) AS n_docs FROM corpus_docs"

INVERSE_DOCUMENT_FREQUENCY = f"WITH {_POSTINGS} SELECT term, df, idf FROM dictionary"

TERM_DICTIONARY = f"WITH {_POSTINGS} SELECT * FROM dictionary"

CORPUS_STATISTICS = f"""
WITH {_OCCURRENCES}
SELECT count(*) AS n_docs, count(DISTINCT doc_id) AS n_ids, count(*) FILTER (len(terms) = 0) AS n_empty,
       (SELECT count(*) FROM occurrences) AS n_occurrences,
       (SELECT count(DISTINCT term) FROM occurrences) AS n_terms,
       (SELECT count(DISTINCT (term, doc_id)) FROM occurrences) AS n_postings,
       coalesce(max(len(terms)), 0) AS max_length
FROM records"""

INVERTED_INDEX = f"WITH {_POSTINGS} SELECT term, doc_id, weight FROM postings"

TF_IDF_TABLE = (
    f"WITH {postings_ctes('documents')} SELECT term, doc_id, weight FROM postings"
)

POSTING_BLOCKS = f"""
WITH {_POSTINGS}
SELECT term, block_no, count(*)::INT AS n_postings, min(doc_id) AS first_doc, max(doc_id) AS last_doc,
       string_agg(doc_id, ',' ORDER BY doc_id) AS doc_ids, max(weight) AS max_weight
FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // 128 AS block_no FROM postings)
GROUP BY term, block_no"""

DOCUMENT_KEYWORDS = f"""
WITH {_POSTINGS}
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term)::INT AS rank,
       term, weight
FROM postings QUALIFY rank <= 5"""

SIMILAR_DOCUMENTS_COSINE = f"""
WITH {_POSTINGS},
unit AS (
    SELECT doc_id, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc_id)) AS part
    FROM postings WHERE weight > 0)
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.part * b.part) AS cosine
FROM unit a JOIN unit b ON a.term = b.term AND a.doc_id < b.doc_id
GROUP BY doc_a, doc_b HAVING round(cosine, 6) >= 0.8"""

RANKED_SEARCH = (
    f"WITH {_POSTINGS}, {_SEARCH_TERMS}, {_TOP_HITS} SELECT * FROM best_hits"
)

BM25_SEARCH = f"""
WITH {_OCCURRENCES}, {_SEARCH_TERMS},
lengths AS (
    SELECT doc_id, sum(len(terms)) / avg(sum(len(terms))) OVER () AS relative_length, count(*) OVER () AS n
    FROM records GROUP BY doc_id),
counts AS (
    SELECT term, doc_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM occurrences GROUP BY term, doc_id),
scores AS (
    SELECT search_id, doc_id,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM sought JOIN counts USING (term) JOIN lengths USING (doc_id) GROUP BY ALL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10"""

BOOLEAN_SEARCH = f"""
WITH {_OCCURRENCES},
held AS (SELECT doc_id, list(DISTINCT term) AS terms FROM occurrences GROUP BY doc_id),
searches AS (
    SELECT search_id, {terms_expr("text")} AS wanted, {terms_expr("without_text")} AS unwanted FROM saved_searches)
SELECT search_id, doc_id
FROM searches JOIN held ON len(wanted) > 0 AND list_has_all(terms, wanted) AND NOT list_has_any(terms, unwanted)"""

PHRASE_SEARCH = f"""
WITH {_OCCURRENCES},
phrases AS (SELECT search_id, {terms_expr("text")} AS phrase FROM saved_searches),
parts AS (
    SELECT search_id, len(phrase) AS n, unnest(phrase) AS term, generate_subscripts(phrase, 1) AS place
    FROM phrases),
matches AS (
    SELECT search_id, doc_id, pos - place + 1 AS first_pos
    FROM parts JOIN occurrences USING (term) GROUP BY search_id, doc_id, record, first_pos, n HAVING count(*) = n)
SELECT search_id, doc_id, count(*) AS n_matches, min(first_pos)::INT AS first_pos FROM matches GROUP BY ALL"""

SPELLING_SUGGESTIONS = f"""
WITH {_POSTINGS}, {_SEARCH_TERMS},
vocabulary AS (SELECT DISTINCT term, df FROM dictionary FULL JOIN sought USING (term)),
triples AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS n
    FROM (
        SELECT DISTINCT term, df, substr(' ' || term || ' ', unnest(generate_series(1, length(term))), 3) AS triple
        FROM vocabulary)),
scores AS (
    SELECT a.term AS unknown_term, b.term AS suggestion, b.df, {rounded_ratio_expr("count(*)", "a.n + b.n - count(*)")} AS sim
    FROM triples a JOIN triples b USING (triple) WHERE a.df IS NULL AND b.df IS NOT NULL
    GROUP BY a.term, b.term, b.df, a.n, b.n)
SELECT unknown_term,
       row_number() OVER (PARTITION BY unknown_term ORDER BY sim DESC, df DESC, suggestion)::INT AS rank,
       suggestion, sim, df
FROM scores WHERE sim >= 0.3 QUALIFY rank <= 3"""

SEARCH_EXPANSION = f"""
WITH {_POSTINGS}, {_SEARCH_TERMS}, {_TOP_HITS},
scores AS (
    SELECT search_id, term, sum(weight) AS score
    FROM best_hits JOIN postings USING (doc_id) ANTI JOIN sought USING (search_id, term) GROUP BY ALL)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, term)::INT AS rank,
       term, score
FROM scores QUALIFY rank <= 5"""

INDEX_LOOKUP_JOB = f"""
WITH {_POSTINGS}, {_SEARCH_TERMS} SELECT term, doc_id, weight FROM postings SEMI JOIN sought USING (term)"""

CORPUS_CUBE = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS record, *, make_timestamp(epoch_us(posted_at))::DATE AS day FROM corpus_docs),
occurrences AS (SELECT record, unnest({terms_expr("text")}) AS term FROM docs)
SELECT grouping(feed, topic, day)::INT AS level, feed, topic, day, count(DISTINCT record) AS n_docs,
       count(DISTINCT doc_id) AS n_ids, count(term) AS n_occurrences, count(DISTINCT term) AS n_terms
FROM docs LEFT JOIN occurrences USING (record) GROUP BY CUBE (feed, topic, day)"""
