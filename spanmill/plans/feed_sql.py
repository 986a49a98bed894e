"""DuckDB reference queries for :mod:`spanmill.plans.feed`, excluding processing timestamps and file counts."""

from spanmill.plans.common_sql import DICTIONARY, hits

_FRAMES = """
frames AS MATERIALIZED (
    SELECT * EXCLUDE (value), decode(msg_key) AS pmid, timezone('UTC', sent_at)::DATE AS sent_day,
           CASE WHEN json_valid(value) THEN if(json_type(value) = 'OBJECT', value, NULL) END AS payload,
           CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN payload IS NULL THEN 'malformed' ELSE 'ok' END AS status
    FROM (SELECT *, try(decode(msg_value)) AS value FROM feed_frames)),
parsed AS MATERIALIZED (
    SELECT *, payload ->> 'title' AS title, payload ->> 'abstract' AS abstract,
           concat_ws(' ', title, abstract) AS raw_text
    FROM frames WHERE topic = 'articles')"""

_HITS = f"""{_FRAMES}, {DICTIONARY},
hits AS MATERIALIZED (
    SELECT frame_id, pmid, sent_at, sent_day, h.* EXCLUDE (id)
    FROM ({hits("(SELECT frame_id AS id, raw_text AS text FROM parsed)")}) h JOIN parsed ON frame_id = id),
matched AS (
    SELECT parsed.*, coalesce(n, 0)::INT AS entity_count, coalesce(keys, []) AS phrase_keys, entities
    FROM parsed
    LEFT JOIN (SELECT frame_id, count(*) AS n, list_sort(list(DISTINCT phrase_key)) AS keys,
                      list({{'text': entity_text, 'type': 'ENTITY'}} ORDER BY start_pos, end_pos) AS entities
               FROM hits GROUP BY frame_id) USING (frame_id))"""

ARTICLE_MESSAGES = """
SELECT article_id, 'articles' AS topic, pmid AS msg_key,
       '{' || concat_ws(',', '"pmid":' || to_json(pmid), '"title":' || to_json(title),
                        '"abstract":' || to_json(abstract)) || '}' AS msg_value
FROM articles WHERE pmid IS NOT NULL"""

PARSED_FRAMES = f"WITH {_FRAMES} SELECT frame_id, pmid, status, title, abstract, raw_text FROM parsed"

LAST_UPDATES = f"""
WITH {_HITS}
SELECT pmid, title, abstract, list_sort(flatten(list(entities))) AS extracted_entities
FROM matched WHERE entity_count > 0 GROUP BY ALL"""

FRAME_ENTITIES = f"""
WITH {_HITS} SELECT frame_id, pmid, entity_count, entities AS extracted_entities FROM matched WHERE entity_count > 0"""

ARCHIVED_HITS = f"""
WITH {_HITS}
SELECT frame_id, start_pos AS entity_begin, end_pos - 1 AS entity_end, pmid, entity_text, 'ENTITY' AS entity_type
FROM hits"""

SINK_TOTALS = f"""
WITH {_HITS}
SELECT pmid, count(DISTINCT (title, abstract)) AS documents, sum(entity_count)::BIGINT AS speed_entities,
       speed_entities AS archive_rows, count(*) AS archive_frames
FROM matched WHERE entity_count > 0 GROUP BY pmid"""

PUBLISHED_TOTALS = f"""
WITH {DICTIONARY}, texts AS (SELECT article_id AS id, concat_ws(' ', title, abstract) AS text FROM articles)
SELECT pmid, count(*) AS published, count(DISTINCT (title, abstract)) FILTER (n > 0) AS documents,
       coalesce(sum(n), 0)::BIGINT AS speed_entities, speed_entities AS archive_rows
FROM articles LEFT JOIN (SELECT id, count(*) AS n FROM ({hits("texts")}) GROUP BY id) ON id = article_id
WHERE pmid IS NOT NULL GROUP BY pmid"""

HITS_OF_BOTH_TOPICS = f"""
WITH {_FRAMES}, {DICTIONARY},
texts AS MATERIALIZED (
    SELECT frame_id AS id, topic, pmid AS doc_ref, raw_text AS text FROM parsed
    UNION ALL
    SELECT frame_id, topic, payload ->> 'doc_id', payload ->> 'text' FROM frames WHERE topic = 'raw_text')
SELECT id AS frame_id, start_pos, end_pos, topic, doc_ref, entity_text FROM ({hits("texts")}) JOIN texts USING (id)"""

DISTINCT_DOCUMENTS = f"""
WITH {_HITS}
SELECT min(frame_id) AS first_frame_id, pmid, min(sent_at) AS first_sent_at, count(*) AS deliveries, entity_count
FROM matched WHERE status = 'ok' GROUP BY pmid, title, abstract, entity_count"""

CURRENT_ENTITIES = f"""
WITH {_HITS}
SELECT pmid, frame_id, sent_at, title, entity_count, phrase_keys
FROM matched WHERE status != 'malformed' AND pmid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY sent_at DESC, frame_id DESC) = 1 AND status = 'ok'"""

HOURLY_PHRASE_COUNTS = f"""
WITH {_HITS}
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, phrase_key, count(*) AS hit_count,
       count(DISTINCT frame_id) AS frame_count
FROM hits GROUP BY ALL"""

PHRASE_TOTALS = f"""
WITH {_HITS}
SELECT phrase_key, count(*) FILTER (NOT is_recent) AS archive_hits, count(*) FILTER (is_recent) AS recent_hits,
       count(*) AS total_hits, count(DISTINCT pmid) AS pmid_count, max(sent_at) AS last_sent_at
FROM (SELECT *, sent_day = (SELECT max(sent_day) FROM parsed) AS is_recent FROM hits) GROUP BY phrase_key"""

FEED_HEALTH = f"""
WITH {_FRAMES}
SELECT topic, partition_no, sent_day, count(*) AS frame_count, count(*) FILTER (msg_key IS NULL) AS unkeyed,
       count(*) FILTER (status = 'tombstone') AS tombstones, count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (sent_at < mark - INTERVAL 1 HOUR) AS late_frames,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, max(sent_at) OVER (PARTITION BY topic, partition_no ORDER BY frame_id) AS mark FROM frames)
GROUP BY ALL"""

TRENDING_PHRASES = f"""
WITH {_HITS}, days AS (SELECT sent_day, phrase_key, count(DISTINCT frame_id) AS n FROM hits GROUP BY ALL)
SELECT sent_day, (row_number() OVER (PARTITION BY sent_day ORDER BY rise DESC, phrase_key))::INT AS rank_no,
       * EXCLUDE (sent_day)
FROM (SELECT a.sent_day, a.phrase_key, a.n AS frame_count, coalesce(b.n, 0) AS previous_count,
             frame_count - previous_count AS rise
      FROM days a LEFT JOIN days b ON a.phrase_key = b.phrase_key AND a.sent_day = b.sent_day + 1)
WHERE rise > 0 QUALIFY rank_no <= 10"""

BACKFILL_TOTALS = f"""
WITH {_HITS}
SELECT sent_day, count(*) FILTER (first_edition = 1) AS hits_before, count(*) FILTER (first_edition > 1) AS hits_added,
       count(*) AS hits_after, count(DISTINCT frame_id) FILTER (first_edition > 1) AS frames_gaining
FROM hits JOIN dictionary USING (phrase_key) GROUP BY sent_day"""

ARCHIVE_FOLDERS = f"""
WITH {_HITS}
SELECT sent_day, 'ENTITY' AS entity_type, count(*) AS hit_count, count(DISTINCT frame_id) AS frame_count,
       count(DISTINCT phrase_key) AS phrase_count
FROM hits GROUP BY sent_day"""
