"""DuckDB SQL for the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, words[start : start + 9] AS words
    FROM items, generate_series(1, greatest(len(words) - 9, 1)) AS starts (start) WHERE len(words) > 0),
stretches AS (
    SELECT doc_id, start, width, words[start : start + width - 1] AS words
    FROM docs, (SELECT DISTINCT len(words) AS width FROM windows),
         generate_series(1, len(words) - width + 1) AS starts (start)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM stretches JOIN windows USING (words))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

BEST_DOCUMENTS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS terms FROM documents WHERE len(terms) > 0),
corpus AS (SELECT count(*) AS n_docs, sum(len(terms)) AS n_terms FROM docs),
postings AS (
    SELECT doc_id, n, term, count(*) AS tf
    FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM docs) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs),
scores AS (
    SELECT item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark)
    JOIN postings USING (term) JOIN weights USING (term), corpus GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
