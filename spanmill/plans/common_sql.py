"""DuckDB SQL fragments shared by the reference queries. Public uppercase constants are common table expressions."""

from spanmill.functions.classes import PRECEDENCE, SEMANTIC_TYPES
from spanmill.functions.logits import LABELS

_WHITESPACE_CHARS = r"\t\n\v\f\r\x{85}\p{Z}"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{N}}]+|[^{_WHITESPACE_CHARS}]"

precedence_list = str(list(PRECEDENCE))


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def lower(text: str) -> str:
    """Return SQL that lowercases ``text``, mapping U+0130 to two characters as Unicode does (DuckDB maps it to one)."""
    return f"lower(replace({text}, chr(304), 'i' || chr(775)))"


def tokens(text: str) -> str:
    return f"regexp_extract_all({text}, '{_TOKEN_PATTERN}')"


def phrase_key(text: str) -> str:
    return lower(f"array_to_string({tokens(text)}, ' ')")


def class_of(type_id: str) -> str:
    cases = " ".join(
        f"WHEN list_contains({list(ids)}, {type_id}) THEN '{name}'"
        for name, ids in SEMANTIC_TYPES.items()
    )
    return f"CASE {cases} ELSE 'MISC' END"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def token_table(texts: str) -> str:
    """Return SQL that tokenizes a table of ``id, text``.

    The output columns are ``id, token_no, start_pos, end_pos, token, gap``; ``gap`` is the preceding whitespace.
    """
    return f"""
    SELECT id, token_no, (end_pos - length(token))::INT AS start_pos, end_pos, token,
           left(unit, length(unit) - length(token)) AS gap
    FROM (SELECT id, (n - 1)::INT AS token_no, unit, regexp_extract(unit, '{_TOKEN_PATTERN}') AS token,
                 (sum(length(unit)) OVER (PARTITION BY id ORDER BY n))::INT AS end_pos
          FROM (SELECT id, unnest(units) AS unit, generate_subscripts(units, 1) AS n
                FROM (SELECT id, regexp_extract_all(text, '[{_WHITESPACE_CHARS}]*(?:{_TOKEN_PATTERN})') AS units FROM {texts})))"""


def remove_overlaps(spans: str, tie_breaker: str) -> str:
    """Return SQL that removes overlaps from a table of ``article_id, start_pos, end_pos``, keeping the longer span."""
    return f"""
    WITH RECURSIVE turns AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY start_pos, {tie_breaker}) AS turn FROM {spans}),
    walk AS (
        SELECT article_id, turn, turn AS holder, start_pos AS s, end_pos AS e, 1 AS slot FROM turns WHERE turn = 1
        UNION ALL
        SELECT article_id, turn, if(takes, turn, holder), if(takes, start_pos, s), if(takes, end_pos, e),
               slot + (start_pos >= e)::INT
        FROM (SELECT t.*, w.holder, w.s, w.e, w.slot,
                     t.start_pos >= w.e OR t.end_pos::BIGINT - t.start_pos > w.e::BIGINT - w.s AS takes
              FROM walk w JOIN turns t ON t.article_id = w.article_id AND t.turn = w.turn + 1))
    SELECT turns.* EXCLUDE (turn)
    FROM turns JOIN (SELECT article_id, max(holder) AS turn FROM walk GROUP BY article_id, slot)
    USING (article_id, turn)"""


ARTICLE_TEXTS = """article_texts AS (
    SELECT article_id AS id, coalesce(title, '') || ' ' || coalesce(abstract, '') AS text FROM articles)"""

MENTIONS = f"""mentions AS (
    SELECT annotation_id, article_id, start_pos, end_pos, mention,
           {class_of("string_split(type_ids, ',')[1]")} AS entity_class, concept_id
    FROM annotations)"""

ENTITIES = """entities AS (
    SELECT doc_no, generate_subscripts(entities, 1) AS position, unnest(entities, recursive := true)
    FROM labeled_docs)"""

CLASS_WEIGHTS = f"""{ENTITIES},
class_weights AS (SELECT type, (sum(count(*)) OVER () / count(*))::DOUBLE AS weight FROM entities GROUP BY type)"""

DICTIONARY = f"""dictionary AS (
    SELECT {phrase_key("phrase")} AS phrase_key, max(len({tokens("phrase")}))::INT AS token_count,
           count(*) AS line_count, min(edition) AS first_edition
    FROM dictionary_lines WHERE len({tokens("phrase")}) > 0 GROUP BY 1)"""


def hits(texts: str, phrases: str = "dictionary") -> str:
    """Return SQL that matches a table of distinct phrase keys against a table of ``id, text``.

    The output columns are ``id, start_pos, end_pos, entity_text, phrase_key``.
    """
    return f"""
    WITH RECURSIVE words AS MATERIALIZED (SELECT *, {lower("token")} AS word FROM ({token_table(texts)})),
    prefixes AS MATERIALIZED (
        SELECT DISTINCT array_to_string(parts[1:n], ' ') AS prefix
        FROM (SELECT string_split(phrase_key, ' ') AS parts, unnest(range(1, len(parts) + 1)) AS n FROM {phrases})),
    runs AS (
        SELECT id, token_no, start_pos, end_pos, token AS entity_text, word AS phrase_key FROM words
        UNION ALL
        SELECT r.id, w.token_no, r.start_pos, w.end_pos, r.entity_text || w.gap || w.token,
               r.phrase_key || ' ' || w.word
        FROM (SELECT * FROM runs SEMI JOIN prefixes ON prefix = phrase_key) r
        JOIN words w ON w.id = r.id AND w.token_no = r.token_no + 1)
    SELECT * EXCLUDE (token_no) FROM runs SEMI JOIN {phrases} USING (phrase_key)"""


def chunk_members(table: str, partition_by: str, order_by: str, tag: str) -> str:
    """Return SQL that selects the BIO-tagged rows inside a chunk, adding ``chunk_no`` and ``entity_class``."""
    window = f"(PARTITION BY {partition_by} ORDER BY {order_by})"
    return f"""
    SELECT *, sum(opens::INT) OVER {window} AS chunk_no, {tag}[3:] AS entity_class
    FROM (SELECT *, {tag} LIKE 'B-%' OR lag({tag}[3:]) OVER {window} IS DISTINCT FROM {tag}[3:] AS opens FROM {table})
    WHERE {tag} != 'O'"""


PIECES = f"""pieces AS (
    SELECT *, list_max(logits) AS peak, list_sum([exp(x - list_max(logits)) FOR x IN logits]) AS exp_sum,
           1 / exp_sum AS probability, {list(LABELS)}[list_position(logits, peak)] AS predicted_tag,
           if(gold_label >= 0, {list(LABELS)}[gold_label + 1], NULL) AS gold_tag
    FROM (SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM piece_logits))"""

SCORED_ENTITIES = f"""{PIECES},
spanned AS (SELECT * FROM pieces WHERE start_pos IS NOT NULL AND end_pos IS NOT NULL),
scored_entities AS (
    SELECT article_id, epoch, min(piece_no) AS first_piece, count(*)::INT AS piece_count, entity_class,
           arg_min(start_pos, piece_no) AS start_pos, arg_max(end_pos, piece_no) AS end_pos, avg(probability) AS score
    FROM ({chunk_members("spanned", "article_id, epoch", "piece_no", "predicted_tag")})
    GROUP BY article_id, epoch, chunk_no, entity_class)"""

LATEST_ENTITIES = f"""{SCORED_ENTITIES}, {ARTICLE_TEXTS},
latest AS (
    SELECT article_id, epoch, text
    FROM (SELECT article_id, max(epoch) AS epoch FROM piece_logits GROUP BY 1) JOIN article_texts ON id = article_id),
latest_entities AS (
    SELECT e.*, text[start_pos + 1 : end_pos] AS entity_text, {strip("text")} = '' AS is_blank
    FROM scored_entities e JOIN latest USING (article_id, epoch))"""
