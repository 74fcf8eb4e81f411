"""Reference SQL (DuckDB dialect) for the result-log jobs.

A record is valid when its value is UTF-8 text holding one JSON object with
the expected field; each key's latest valid record has the highest offset,
ties going to the higher partition.
"""

_TOTALS_CTE = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM total_records
), parsed AS (
  SELECT decode(key) AS word, "offset", "partition", "timestamp", try(decode(value)) AS t FROM recs
), valid AS (
  SELECT word, "offset", "partition", "timestamp", json_extract(t, '$.total_frequency')::BIGINT AS total
  FROM parsed
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.total_frequency') IN ('BIGINT', 'UBIGINT')
)
"""

LATEST_TOTALS_SQL = _TOTALS_CTE + """
SELECT word, total FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM valid) WHERE rn = 1
"""

LATEST_RECORD_PER_KEY_SQL = """
SELECT k AS key, "offset", v AS value FROM (
  SELECT decode(key) AS k, "offset", try(decode(value)) AS v,
         row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM total_records) WHERE rn = 1
"""

_INDEX_CTE = r"""
WITH recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM index_records
), parsed AS (
  SELECT decode(key) AS word, "offset", "partition", try(decode(value)) AS t FROM recs
), valid AS (
  SELECT word, "offset", "partition", json_extract(t, '$.documents[*]') AS docs
  FROM parsed
  WHERE json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.documents') = 'ARRAY'
), entries AS (
  SELECT word, "offset", "partition", unnest(docs) AS e, unnest(generate_series(1, len(docs))) AS position
  FROM valid
), typed AS (
  SELECT word, "offset", "partition", position::BIGINT AS position,
         json_extract_string(e, '$.folder') AS folder, json_extract_string(e, '$.name') AS name,
         CASE WHEN json_type(e, '$.count') IN ('BIGINT', 'UBIGINT')
              THEN json_extract(e, '$.count')::BIGINT END AS "count"
  FROM entries
)
"""

DECODED_INDEX_RECORDS_SQL = _INDEX_CTE + """
SELECT "partition", "offset", position, word, folder, name, "count" FROM typed
"""

LATEST_POSTING_LISTS_SQL = _INDEX_CTE + """
, latest AS (
  SELECT word, "offset", "partition" FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM valid) WHERE rn = 1)
SELECT t.word, t.position, t.folder, t.name, t."count"
FROM typed t JOIN latest l USING (word, "offset", "partition")
"""

RAW_RESULT_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS key, try(decode(value)) AS value
FROM index_records
UNION ALL
SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(key) AS key, try(decode(value)) AS value
FROM total_records
"""

FLAST_RESULT_ROWS_SQL = _INDEX_CTE + """
, latest AS (
  SELECT word, "offset", "partition" FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM valid WHERE word = 'flast') WHERE rn = 1)
SELECT row_number() OVER (ORDER BY t.folder NULLS FIRST, t.name NULLS FIRST, t."count" NULLS FIRST)::BIGINT
         AS id, t.folder, t.name, t."count"
FROM typed t JOIN latest l USING (word, "offset", "partition")
"""

TOTALS_AT_LOG_END_SQL = _TOTALS_CTE + """
SELECT word, total AS total_frequency, "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY "offset" DESC, "partition" DESC) AS rn
  FROM valid) WHERE rn = 1
"""

INCONSISTENT_SNAPSHOTS_SQL = _INDEX_CTE + """
, idx AS (
  SELECT v.word, (SELECT coalesce(sum(t."count"), 0) FROM typed t
                  WHERE t.word = v.word AND t."offset" = v."offset" AND t."partition" = v."partition")
         AS index_total
  FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY "offset" DESC, "partition" DESC) AS rn
        FROM valid) v WHERE rn = 1)
, trecs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM total_records)
, tparsed AS (SELECT decode(key) AS word, "offset", "partition", try(decode(value)) AS t FROM trecs)
, tvalid AS (
  SELECT word, "offset", "partition", json_extract(t, '$.total_frequency')::BIGINT AS total
  FROM tparsed
  WHERE json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_type(t, '$.total_frequency') IN ('BIGINT', 'UBIGINT'))
, tot AS (
  SELECT word, total AS snapshot_total FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM tvalid) WHERE rn = 1)
SELECT coalesce(tot.word, idx.word) AS word, tot.snapshot_total, idx.index_total::BIGINT AS index_total
FROM tot FULL OUTER JOIN idx ON tot.word = idx.word
WHERE tot.snapshot_total IS DISTINCT FROM idx.index_total
"""

# Every record beside all commits that took it.
FIRST_COMMITS_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM doc_records)
SELECT *, (epoch_us(committed_at) - epoch_us("timestamp")) / 1e6 AS delay_seconds FROM (
  SELECT r.topic, r."partition", r."offset", r."timestamp",
         arg_min(c.commit_id, (c.committed_at, c.commit_id)) AS commit_id, min(c.committed_at) AS committed_at
  FROM recs r LEFT JOIN index_commits c
    ON c."partition" = r."partition" AND r."offset" BETWEEN c.first_offset AND c.last_offset
  GROUP BY r.topic, r."partition", r."offset", r."timestamp")
"""
