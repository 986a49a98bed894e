"""DuckDB reference SQL for the queries in :mod:`spanmill.plans.datasets` that have exact results."""

from spanmill.plans.common_sql import (
    CLASS_WEIGHTS,
    ENTITIES,
    chunk_members,
    lower,
    strip,
    token_table,
)

_TAGGED = """tagged AS (
    SELECT seq_id, split_name, (generate_subscripts(tokens, 1) - 1)::INT AS token_no, unnest(tokens) AS token,
           unnest(ner_tags) AS tag
    FROM bio_sequences),
vocabulary AS (
    SELECT tag AS label, (row_number() OVER (ORDER BY tag) - 1)::INT AS label_id,
           if(tag = 'O', 'O', tag[3:]) AS base_class, count(*) AS token_count
    FROM tagged WHERE split_name = 'train' GROUP BY tag)"""


def _special_token_id(token: str) -> str:
    return f"(SELECT piece_id FROM piece_vocab WHERE piece = '{token}')"


_PIECES = f"""{_TAGGED},
words AS (SELECT DISTINCT token FROM tagged WHERE {strip("token")} != ''),
longest_fits AS MATERIALIZED (
    SELECT token, done, max(upto) AS upto, arg_max(piece_id, upto) AS piece_id
    FROM (SELECT token, done, unnest(range(done + 1, length(token) + 1)) AS upto
          FROM (SELECT token, unnest(range(length(token))) AS done FROM words WHERE length(token) <= 100))
    JOIN piece_vocab ON piece = if(done = 0, '', '##') || token[done + 1 : upto]
    GROUP BY token, done),
cuts AS (
    SELECT token, 0::BIGINT AS done, []::BIGINT[] AS ids FROM words
    UNION ALL
    SELECT token, upto, list_append(ids, piece_id) FROM cuts JOIN longest_fits USING (token, done)),
word_pieces AS (
    SELECT token, ids IS NULL AS falls_back, coalesce(ids, [{_special_token_id("[UNK]")}]) AS ids
    FROM words LEFT JOIN (SELECT * FROM cuts WHERE done = length(token)) USING (token)),
pieces AS (
    SELECT *, row_number() OVER (PARTITION BY seq_id ORDER BY token_no, nth) AS place
    FROM (SELECT seq_id, token_no, tag, falls_back, unnest(ids) AS piece_id, generate_subscripts(ids, 1) AS nth
          FROM tagged JOIN word_pieces USING (token)))"""

CLASS_BALANCE = f"""
WITH {ENTITIES}
SELECT type AS entity_type, (row_number() OVER (ORDER BY count(*) DESC, min([doc_no, position])))::INT AS rank_no,
       count(*) AS example_count, concat(sum(count(*)) OVER (), ' / ', count(*)) AS calculation,
       (sum(count(*)) OVER () / count(*))::DOUBLE AS weight, printf('%.2f', weight)::DOUBLE AS weight_2dp
FROM entities GROUP BY type"""

TOP_MENTIONS = f"""
WITH {ENTITIES}
SELECT type AS entity_type, (row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, normal_text))::INT AS rank_no,
       normal_text, count(*) AS mention_count, count(DISTINCT doc_no) AS doc_count,
       count(*) / sum(count(*)) OVER (PARTITION BY type) AS share
FROM (SELECT *, {lower(strip("text"))} AS normal_text FROM entities)
WHERE normal_text != '' GROUP BY type, normal_text QUALIFY rank_no <= 20"""

SPLIT_SIZES = f"""
WITH {ENTITIES},
labels AS (
    SELECT coalesce(label, 'NO_ENTITY') AS doc_label, count(*) AS documents, sum(count(*)) OVER () AS n,
           n - ceil(n / 5)::BIGINT AS t
    FROM labeled_docs
    LEFT JOIN (SELECT doc_no, first(type ORDER BY k DESC, position) AS label
               FROM (SELECT doc_no, type, count(*) AS k, min(position) AS position FROM entities GROUP BY ALL)
               GROUP BY ALL) USING (doc_no)
    GROUP BY 1),
train AS (
    SELECT doc_label, documents, n - t AS r, r - ceil(r / 2)::BIGINT AS v,
           (documents * t // n + (row_number() OVER (ORDER BY documents * t % n DESC, doc_label)
                                  <= t - sum(documents * t // n) OVER ())::INT)::BIGINT AS train_docs
    FROM labels)
SELECT doc_label, documents, train_docs,
       (rest * v // r + (row_number() OVER (ORDER BY rest * v % r DESC, doc_label)
                         <= v - sum(rest * v // r) OVER ())::INT)::BIGINT AS validation_docs,
       rest - validation_docs AS test_docs
FROM (SELECT *, documents - train_docs AS rest FROM train)"""

BIO_TAGS = f"""
WITH {ENTITIES},
tokens AS MATERIALIZED ({token_table("(SELECT doc_no AS id, text FROM labeled_docs)")}),
started AS MATERIALIZED (
    SELECT e.*, t.token_no AS first_token FROM entities e JOIN tokens t ON t.id = doc_no AND t.start_pos = e.start),
covered AS MATERIALIZED (
    SELECT id, position, type, first_token, unnest(range(first_token, t.token_no + 1)) AS token_no
    FROM started e JOIN tokens t ON t.id = doc_no AND t.end_pos = e."end"),
tags AS (
    SELECT id, token_no, arg_max(if(token_no = first_token, 'B-', 'I-') || type, position) AS tag
    FROM covered GROUP BY id, token_no)
SELECT doc_no, coalesce(tokens, []) AS tokens, coalesce(ner_tags, []) AS ner_tags
FROM labeled_docs
LEFT JOIN (SELECT id AS doc_no, list(token ORDER BY token_no) AS tokens,
                  list(coalesce(tag, 'O') ORDER BY token_no) AS ner_tags
           FROM tokens LEFT JOIN tags USING (id, token_no) GROUP BY id) USING (doc_no)"""

LABEL_VOCABULARY = f"WITH {_TAGGED} SELECT * FROM vocabulary"

LABEL_WEIGHTS = f"""
WITH {_TAGGED}, {CLASS_WEIGHTS}
SELECT label, label_id, coalesce(weight, 1) AS weight
FROM vocabulary LEFT JOIN class_weights ON type = base_class AND label != 'O'"""

SPLIT_CHECKS = f"""
WITH {_TAGGED},
checked AS (
    SELECT seq_id, tag, if(tag IN (SELECT label FROM vocabulary), NULL, tag) AS unseen,
           tag LIKE 'I-%' AND lag(tag[3:]) OVER (PARTITION BY seq_id ORDER BY token_no) IS DISTINCT FROM tag[3:]
           AS stray
    FROM tagged)
SELECT split_name, count(DISTINCT seq_id) AS sequence_count, count(*) FILTER (tag IS NULL) AS empty_sequences,
       count(tag) AS token_count, count(*) FILTER (tag != 'O') AS entity_tokens,
       count(*) FILTER (stray) AS stray_inside_tags, list_sort(list_distinct(list(unseen))) AS unseen_tags,
       count(DISTINCT seq_id) FILTER (unseen IS NOT NULL) AS unseen_sequences
FROM bio_sequences LEFT JOIN checked USING (seq_id) GROUP BY split_name"""

CHUNKS = f"""
WITH {_TAGGED}
SELECT seq_id, min(token_no) AS first_token, max(token_no) AS last_token, entity_class,
       string_agg(token, ' ' ORDER BY token_no) AS chunk_text
FROM ({chunk_members("tagged", "seq_id", "token_no", "tag")}) GROUP BY seq_id, chunk_no, entity_class"""

MODEL_INPUTS = f"""
WITH RECURSIVE {_PIECES}
SELECT seq_id, split_name, [{_special_token_id("[CLS]")}] || coalesce(ids, []) || [{_special_token_id("[SEP]")}] AS input_ids,
       [-100] || coalesce(label_ids, []) || [-100] AS labels
FROM bio_sequences
LEFT JOIN (SELECT seq_id, list(piece_id ORDER BY place) AS ids,
                  list(if(nth = 1, label_id, -100) ORDER BY place) AS label_ids
           FROM pieces JOIN vocabulary ON label = tag WHERE place <= 510 GROUP BY seq_id) USING (seq_id)
WHERE seq_id NOT IN (SELECT seq_id FROM tagged ANTI JOIN vocabulary ON label = tag)"""

TRUNCATION_REPORT = f"""
WITH RECURSIVE {_PIECES}
SELECT split_name, count(DISTINCT seq_id) AS sequence_count, count(place) AS piece_count,
       count(*) FILTER (falls_back) AS unknown_tokens, count(*) FILTER (place = 511) AS truncated_sequences,
       count(*) FILTER (place > 510) AS lost_pieces,
       count(*) FILTER (place > 510 AND nth = 1 AND tag != 'O') AS lost_entity_tokens
FROM bio_sequences LEFT JOIN pieces USING (seq_id) GROUP BY split_name"""
