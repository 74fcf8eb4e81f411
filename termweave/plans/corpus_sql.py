"""Reference SQL (DuckDB dialect) for the document-log jobs.

Each statement restates a job's result declaratively over tables registered
under their own names (``doc_records``, ``stop_words``); the test suite runs
them in DuckDB and compares with the Spark jobs. DuckDB lowercases U+0130 to a
plain ``i`` while the full Unicode mapping gives ``i`` plus U+0307, so the
statements spell that one mapping out before lowercasing.
"""

# Distinct records parsed into documents, and their surviving word occurrences.
CORPUS_TOKENS_CTE = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
         "timestamp", key, value
  FROM doc_records
), parsed AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS obj
  FROM (SELECT *, try(decode(value)) AS t FROM recs)
), docs AS (
  SELECT topic, "partition", "offset", "timestamp", obj,
         json_extract_string(obj, '$.folder') AS folder,
         json_extract_string(obj, '$.name') AS name,
         json_extract_string(obj, '$.content') AS content
  FROM parsed
), runs AS (
  SELECT topic, "partition", "offset", folder, name,
         unnest(regexp_extract_all(lower(replace(content, chr(304), 'i' || chr(775))),
                                   '[\p{L}\p{N}_]+')) AS word
  FROM docs
), raw_tokens AS (
  SELECT * FROM runs WHERE regexp_full_match(word, '[a-z]+')
), tokens AS (
  SELECT * FROM raw_tokens WHERE word NOT IN (SELECT word FROM stop_words)
), postings AS (
  SELECT word, folder, name, count(*)::BIGINT AS "count" FROM tokens GROUP BY ALL
), totals AS (
  SELECT word, count(*)::BIGINT AS total_frequency FROM tokens GROUP BY word
)
"""

TERM_TOTALS_SQL = CORPUS_TOKENS_CTE + "SELECT word, total_frequency FROM totals"

TOP_TEN_TERMS_SQL = CORPUS_TOKENS_CTE + """
SELECT row_number() OVER (ORDER BY total_frequency DESC, word)::BIGINT AS rank,
       word AS term, total_frequency
FROM totals ORDER BY total_frequency DESC, word LIMIT 10
"""

RANKED_VOCABULARY_SQL = CORPUS_TOKENS_CTE + """
SELECT row_number() OVER (ORDER BY total_frequency DESC, word)::BIGINT AS rank,
       word, total_frequency
FROM totals
"""

POSTINGS_SQL = CORPUS_TOKENS_CTE + 'SELECT word, folder, name, "count" FROM postings'

POSTING_LISTS_SQL = CORPUS_TOKENS_CTE + """
SELECT word,
       list({'folder': folder, 'name': name, 'count': "count"}
            ORDER BY folder NULLS FIRST, name NULLS FIRST) AS documents
FROM postings GROUP BY word
"""

DOCUMENT_FREQUENCIES_SQL = CORPUS_TOKENS_CTE + """
SELECT word, count(*)::BIGINT AS documents, sum("count")::BIGINT AS total_frequency
FROM postings GROUP BY word
"""

FOLDER_TERM_TOTALS_SQL = CORPUS_TOKENS_CTE + """
SELECT folder, word, sum("count")::BIGINT AS total_frequency, count(*)::BIGINT AS documents
FROM postings GROUP BY folder, word
"""

FOLDER_TOP_TEN_SQL = CORPUS_TOKENS_CTE + """
SELECT folder, rank, term, total_frequency FROM (
  SELECT folder, word AS term, count(*)::BIGINT AS total_frequency,
         row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, word)::BIGINT AS rank
  FROM tokens GROUP BY folder, word)
WHERE rank <= 10
"""

RECORD_WORDS_SQL = CORPUS_TOKENS_CTE + r"""
SELECT r.topic, r."partition", r."offset",
       coalesce(list(w.word ORDER BY w.pos) FILTER (WHERE w.word IS NOT NULL), []) AS words
FROM recs r LEFT JOIN (
  SELECT topic, "partition", "offset", u.word, u.pos FROM (
    SELECT topic, "partition", "offset",
           unnest(regexp_extract_all(lower(replace(content, chr(304), 'i' || chr(775))),
                                     '[\p{L}\p{N}_]+')) AS word,
           unnest(range(1, 1 + len(regexp_extract_all(lower(replace(content, chr(304), 'i' || chr(775))),
                                                       '[\p{L}\p{N}_]+')))) AS pos
    FROM docs) u
  WHERE regexp_full_match(u.word, '[a-z]+')) w
USING (topic, "partition", "offset")
GROUP BY r.topic, r."partition", r."offset"
"""

WORD_OCCURRENCES_SQL = CORPUS_TOKENS_CTE + r"""
SELECT topic, "partition", "offset",
       row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY pos)::BIGINT AS position,
       folder, name, word
FROM (
  SELECT topic, "partition", "offset", folder, name, u.word, u.pos FROM (
    SELECT topic, "partition", "offset", folder, name,
           unnest(regexp_extract_all(lower(replace(content, chr(304), 'i' || chr(775))),
                                     '[\p{L}\p{N}_]+')) AS word,
           unnest(range(1, 1 + len(regexp_extract_all(lower(replace(content, chr(304), 'i' || chr(775))),
                                                       '[\p{L}\p{N}_]+')))) AS pos
    FROM docs) u
  WHERE regexp_full_match(u.word, '[a-z]+') AND u.word NOT IN (SELECT word FROM stop_words))
"""

SEARCH_FLAST_SQL = CORPUS_TOKENS_CTE + """
SELECT folder, name, "count" FROM postings WHERE word = 'flast'
"""

CORPUS_SIZES_SQL = CORPUS_TOKENS_CTE + """
SELECT (SELECT count(*) FROM recs)::BIGINT AS records,
       (SELECT count(*) FROM (SELECT DISTINCT folder, name FROM docs WHERE content IS NOT NULL))::BIGINT
         AS documents,
       (SELECT count(*) FROM (SELECT DISTINCT folder, name FROM postings))::BIGINT AS documents_with_words,
       (SELECT count(*) FROM raw_tokens)::BIGINT AS raw_words,
       (SELECT count(*) FROM tokens)::BIGINT AS words,
       (SELECT count(*) FROM postings)::BIGINT AS postings,
       (SELECT count(DISTINCT word) FROM postings)::BIGINT AS vocabulary
"""

FOLDER_SIZES_SQL = CORPUS_TOKENS_CTE + """
, considered AS (SELECT * FROM docs WHERE obj IS NOT NULL)
, per_record AS (
  SELECT c.folder, c.name, count(t.word) AS w
  FROM considered c LEFT JOIN tokens t USING (topic, "partition", "offset")
  GROUP BY c.topic, c."partition", c."offset", c.folder, c.name)
SELECT p.folder, count(*)::BIGINT AS records, count(DISTINCT coalesce(p.name, chr(0)))::BIGINT AS documents,
       sum(w)::BIGINT AS words,
       coalesce(any_value(v.vocabulary), 0)::BIGINT AS vocabulary
FROM per_record p LEFT JOIN (
  SELECT t.folder, count(DISTINCT t.word) AS vocabulary FROM tokens t GROUP BY t.folder
) v ON p.folder IS NOT DISTINCT FROM v.folder
GROUP BY p.folder
"""

EMPTY_DOCUMENTS_SQL = CORPUS_TOKENS_CTE + """
, considered AS (SELECT * FROM docs WHERE obj IS NOT NULL)
SELECT c.folder, c.name, count(*)::BIGINT AS records
FROM considered c
WHERE NOT EXISTS (SELECT 1 FROM postings p
                  WHERE p.folder IS NOT DISTINCT FROM c.folder AND p.name IS NOT DISTINCT FROM c.name)
GROUP BY c.folder, c.name
"""

REPEATED_DOCUMENTS_SQL = CORPUS_TOKENS_CTE + """
SELECT folder, name, count(*)::BIGINT AS records, count(DISTINCT content)::BIGINT AS contents,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM docs WHERE obj IS NOT NULL
GROUP BY folder, name HAVING count(*) >= 2
"""

TOTAL_RECORDS_SQL = CORPUS_TOKENS_CTE + """
SELECT word AS key, '{"total_frequency":' || total_frequency || '}' AS value FROM totals
"""

INDEX_RECORDS_SQL = CORPUS_TOKENS_CTE + """
SELECT word AS key,
       replace(replace(
         to_json({'documents': list({'folder': folder, 'name': name, 'count': "count"}
                                     ORDER BY folder NULLS FIRST, name NULLS FIRST)})::VARCHAR,
         '"folder":null,', ''), '"name":null,', '') AS value
FROM postings GROUP BY word
"""

LARGE_POSTING_LISTS_SQL = CORPUS_TOKENS_CTE + """
, d AS (SELECT count(*) AS n FROM (SELECT DISTINCT folder, name FROM postings))
SELECT word, count(*)::BIGINT AS documents, count(*) / any_value(d.n) AS share,
       sum("count")::BIGINT AS total_frequency
FROM postings, d GROUP BY word HAVING count(*) >= 0.05 * any_value(d.n)
"""

ANSWERED_SEARCHES_SQL = CORPUS_TOKENS_CTE + """
, reqs AS (SELECT DISTINCT ON (request_id) request_id, term FROM search_requests)
SELECT r.request_id,
       row_number() OVER (PARTITION BY r.request_id ORDER BY p.folder NULLS FIRST, p.name NULLS FIRST)::BIGINT
         AS id, p.folder, p.name, p."count"
FROM reqs r JOIN postings p ON p.word = r.term
WHERE r.term IS NOT NULL AND r.term <> ''
"""

SEARCH_OUTCOMES_SQL = CORPUS_TOKENS_CTE + """
, reqs AS (SELECT DISTINCT ON (request_id) request_id, term FROM search_requests)
, stats AS (SELECT word, count(*) AS documents, sum("count") AS occurrences FROM postings GROUP BY word)
SELECT r.request_id,
       CASE WHEN r.term IS NULL OR r.term = '' THEN 'error'
            WHEN s.word IS NOT NULL THEN 'hit' ELSE 'miss' END AS status,
       CASE WHEN r.term IS NULL OR r.term = '' THEN NULL ELSE coalesce(s.documents, 0) END::BIGINT
         AS documents,
       CASE WHEN r.term IS NULL OR r.term = '' THEN NULL ELSE coalesce(s.occurrences, 0) END::BIGINT
         AS occurrences
FROM reqs r LEFT JOIN stats s ON s.word = r.term
"""

ANSWERS_AS_OF_REQUEST_SQL = CORPUS_TOKENS_CTE + """
, reqs AS (SELECT DISTINCT ON (request_id) request_id, term, requested_at FROM search_requests)
, timed AS (
  SELECT t.word, t.folder, t.name, d."timestamp", count(*) AS n
  FROM tokens t JOIN docs d USING (topic, "partition", "offset")
  GROUP BY ALL)
, hits AS (
  SELECT r.request_id, x.folder, x.name, sum(x.n)::BIGINT AS "count"
  FROM reqs r JOIN timed x ON x.word = r.term AND x."timestamp" <= r.requested_at
  WHERE r.term IS NOT NULL AND r.term <> ''
  GROUP BY r.request_id, x.folder, x.name)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY folder NULLS FIRST, name NULLS FIRST)::BIGINT
         AS id, folder, name, "count"
FROM hits
"""

DOCUMENT_COUNTS_AS_DOUBLE_SQL = CORPUS_TOKENS_CTE + """
SELECT word, count(*)::DOUBLE AS documents FROM postings GROUP BY word
"""

REJECTION_REASONS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM doc_records
), t AS (
  SELECT *, try(decode(value)) AS txt FROM recs
)
SELECT topic, "partition", "offset", "timestamp", try(decode(key)) AS key,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN txt IS NULL OR NOT json_valid(txt) THEN 'invalid_json'
            WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_content' END AS reason
FROM t
WHERE value IS NULL OR txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'
   OR json_extract_string(txt, '$.content') IS NULL
"""

LANDED_DOCUMENTS_SQL = CORPUS_TOKENS_CTE + """
SELECT d.topic, d."partition", d."offset", d."timestamp", try(decode(r.key)) AS key_text,
       d.folder, d.name, d.content, d.content IS NOT NULL AS usable
FROM docs d JOIN recs r USING (topic, "partition", "offset")
"""

NORMALIZED_TEXT_SQL = CORPUS_TOKENS_CTE + r"""
SELECT topic, "partition", "offset",
       lower(replace(regexp_replace(content, '[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+', ' ', 'g'),
                     chr(304), 'i' || chr(775))) AS text
FROM docs
"""

WORD_TOTALS_AND_DOCUMENTS_SQL = CORPUS_TOKENS_CTE + """
SELECT word, sum("count")::BIGINT AS total_frequency, count(*)::BIGINT AS documents
FROM postings GROUP BY word
"""


def _topn_requests_cte() -> str:
    """Distinct top-N requests with validity and value of n (Unicode digits, by rule)."""
    from termweave.functions.numbers import _DIGITS_FROM, _DIGITS_TO
    src = _DIGITS_FROM.replace("'", "''")
    dst = _DIGITS_TO
    return CORPUS_TOKENS_CTE + rf"""
, reqs AS (SELECT DISTINCT ON (request_id) request_id, n FROM topn_requests)
, nparsed AS (
  SELECT request_id, coalesce(regexp_full_match(n, '\p{{Nd}}+'), false) AS valid,
         regexp_replace(translate(n, '{src}', '{dst}'), '^0+(.)', '\1') AS digits
  FROM reqs)
, sized AS (
  SELECT request_id, valid,
         CASE WHEN valid AND length(digits) <= 38 THEN CAST(digits AS DECIMAL(38,0)) END AS n_value
  FROM nparsed)
, v AS (SELECT count(*) AS vocabulary FROM totals)
"""


def topn_request_outcomes_sql() -> str:
    return _topn_requests_cte() + """
SELECT request_id, valid, n_value,
       CASE WHEN valid THEN least(coalesce(n_value, v.vocabulary), v.vocabulary) END::BIGINT AS rows
FROM sized, v
"""


def answered_topn_requests_sql() -> str:
    return _topn_requests_cte() + """
, ranked AS (
  SELECT row_number() OVER (ORDER BY total_frequency DESC, word) AS rank, word, total_frequency
  FROM totals)
SELECT s.request_id, r.rank::BIGINT AS rank, r.word AS term, r.total_frequency
FROM sized s JOIN ranked r ON s.valid AND (s.n_value IS NULL OR r.rank <= s.n_value)
"""

# Only the newest record of each document, and its words.
LATEST_POSTINGS_SQL = CORPUS_TOKENS_CTE + r"""
, latest AS (
  SELECT folder, name, content FROM docs WHERE content IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY folder, name
                             ORDER BY "timestamp" DESC, "offset" DESC, "partition" DESC, topic DESC) = 1
), latest_runs AS (
  SELECT folder, name, unnest(regexp_extract_all(lower(replace(content, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]+')) AS word
  FROM latest
)
SELECT word, folder, name, count(*)::BIGINT AS "count" FROM latest_runs
WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
"""

# Every document that holds an asked word is scored; the first ten stay.
RELEVANT_DOCUMENTS_SQL = CORPUS_TOKENS_CTE + r"""
, asked AS (
  SELECT DISTINCT request_id, word FROM (
    SELECT request_id, unnest(regexp_extract_all(lower(replace(term, chr(304), 'i' || chr(775))), '[\p{L}\p{N}_]+')) AS word
    FROM search_requests)
  WHERE regexp_full_match(word, '[a-z]+') AND word NOT IN (SELECT word FROM stop_words)
), lengths AS (
  SELECT folder, name, sum("count") AS length FROM postings GROUP BY ALL
), corpus AS (
  SELECT count(*) AS documents, avg(length) AS average FROM lengths
), holding AS (
  SELECT word, count(*) AS holding FROM postings GROUP BY word
), scores AS (
  SELECT request_id, p.folder, p.name,
         round(sum(ln(1 + (documents - holding + 0.5) / (holding + 0.5))
                   * 2.2 * "count" / ("count" + 0.3 + 0.9 * length / average)), 9) AS score
  FROM asked JOIN postings p USING (word) JOIN holding USING (word)
  JOIN lengths l ON l.folder IS NOT DISTINCT FROM p.folder AND l.name IS NOT DISTINCT FROM p.name, corpus
  GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, folder NULLS FIRST, name NULLS FIRST)::BIGINT AS rank,
       folder, name, score
FROM scores QUALIFY rank <= 10
"""
