"""DuckDB reference SQL for the queries in :mod:`spanmill.plans.dictionary`."""

from spanmill.plans.common_sql import (
    ARTICLE_TEXTS,
    DICTIONARY,
    ENTITIES,
    LATEST_ENTITIES,
    MENTIONS,
    hits,
    phrase_key,
    safe_divide,
    tokens,
    remove_overlaps,
)

_HITS = f"{ARTICLE_TEXTS}, {DICTIONARY}, hits AS MATERIALIZED ({hits('article_texts')})"

DICTIONARY_PHRASES = f"WITH {DICTIONARY} SELECT * FROM dictionary"

DICTIONARY_HITS = f"WITH {_HITS} SELECT id AS article_id, * EXCLUDE (id), 'ENTITY' AS entity_type FROM hits"

LONGEST_HITS = f"""
WITH {_HITS} SELECT * FROM ({remove_overlaps("(SELECT id AS article_id, * EXCLUDE (id) FROM hits)", "end_pos")})"""

DICTIONARY_USAGE = f"""
WITH {_HITS},
forms AS (
    SELECT phrase_key, first(entity_text ORDER BY n DESC, entity_text) AS common_form
    FROM (SELECT phrase_key, entity_text, count(*) AS n FROM hits GROUP BY ALL) GROUP BY ALL)
SELECT phrase_key, count(id) AS hit_count, count(DISTINCT id) AS article_count, common_form
FROM dictionary LEFT JOIN hits USING (phrase_key) LEFT JOIN forms USING (phrase_key) GROUP BY ALL"""

DICTIONARY_RECALL = f"""
WITH {_HITS}, {MENTIONS},
gold AS (
    SELECT DISTINCT article_id AS id, start_pos, end_pos, unnest([entity_class, 'ALL']) AS entity_class
    FROM mentions SEMI JOIN articles USING (article_id)
    UNION ALL SELECT NULL, NULL, NULL, 'ALL')
SELECT entity_class, gold_spans, found_spans, {safe_divide("found_spans", "gold_spans")} AS recall, hit_count,
       if(entity_class = 'ALL', {safe_divide("found_spans", "hit_count")}, NULL) AS "precision"
FROM (SELECT entity_class, count(id) AS gold_spans, count(phrase_key) AS found_spans,
             if(entity_class = 'ALL', (SELECT count(*) FROM hits SEMI JOIN annotations ON article_id = id), NULL)
             AS hit_count
      FROM gold LEFT JOIN hits USING (id, start_pos, end_pos) GROUP BY entity_class)"""

TYPED_HITS = f"""
WITH {ARTICLE_TEXTS}, {ENTITIES},
lexicon AS MATERIALIZED (
    SELECT phrase_key, first(type ORDER BY n DESC, type) AS entity_class, max(n) AS support
    FROM (SELECT {phrase_key("text")} AS phrase_key, type, count(*) AS n FROM entities GROUP BY ALL)
    WHERE phrase_key != '' GROUP BY ALL)
SELECT id AS article_id, * EXCLUDE (id) FROM ({hits("article_texts", "lexicon")}) JOIN lexicon USING (phrase_key)"""

LINKED_HITS = f"""
WITH {_HITS},
links AS (
    SELECT phrase_key, first(concept_id ORDER BY n DESC, first_id) AS concept_id, count(*)::INT AS candidates,
           max(n) / sum(n) AS share
    FROM (SELECT {phrase_key("mention")} AS phrase_key, concept_id, count(*) AS n, min(annotation_id) AS first_id
          FROM annotations WHERE concept_id != '-1' GROUP BY ALL)
    GROUP BY phrase_key)
SELECT id AS article_id, start_pos, end_pos, phrase_key, concept_id, coalesce(candidates, 0) AS candidates, share
FROM hits LEFT JOIN links USING (phrase_key)"""

DICTIONARY_GAPS = f"""
WITH {LATEST_ENTITIES}, {DICTIONARY}
SELECT phrase_key, entity_class, count(*) AS entity_count, count(DISTINCT article_id) AS article_count,
       avg(score) AS mean_score
FROM (SELECT *, {phrase_key("entity_text")} AS phrase_key FROM latest_entities) ANTI JOIN dictionary USING (phrase_key)
WHERE phrase_key != '' GROUP BY ALL"""

ANNOTATED_ARTICLES = f"""
WITH {DICTIONARY}, texts AS (SELECT article_id AS id, concat_ws(' ', title, abstract) AS text FROM articles)
SELECT unnest(['batch', 'stream']) AS run_mode, id AS article_id, len({tokens("text")})::INT AS token_count,
       coalesce(entities, []) AS dictionary_entities
FROM texts
LEFT JOIN (SELECT id, list({{'begin': start_pos, 'end': end_pos - 1, 'result': entity_text, 'entity': 'ENTITY'}}
                           ORDER BY start_pos, end_pos) AS entities
           FROM ({hits("texts")}) GROUP BY id) USING (id)"""
