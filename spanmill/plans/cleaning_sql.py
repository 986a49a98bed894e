"""The results of :mod:`spanmill.plans.cleaning` in DuckDB's SQL."""

from spanmill.operators.spans import STOP_MENTIONS
from spanmill.plans.common_sql import (
    ARTICLE_TEXTS,
    MENTIONS,
    class_of,
    lower,
    precedence_list,
    strip,
    token_table,
    remove_overlaps,
)

_PRECEDENCE = f"list_position({precedence_list}, entity_class)"
_INTEGER_PATTERN = "' *[+-]?[0-9]{1,9} *'"

_CORPUS = f"""
parts AS (
    SELECT file_id, generate_subscripts(parts, 1) AS part_no, {strip("unnest(parts)")} AS block
    FROM (SELECT file_id, string_split(regexp_replace(content, '\\r\\n?', chr(10), 'g'), chr(10) || chr(10)) AS parts
          FROM corpus_files)),
blocks AS (
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY part_no) - 1)::INT AS block_no,
           row_number() OVER (ORDER BY file_id, part_no) AS id, string_split(block, chr(10)) AS lines
    FROM parts WHERE block != ''),
lines AS (
    SELECT *, string_split(line, chr(9)) AS fields,
           CASE WHEN line_count = 1 THEN 'short_block'
                WHEN line_no = 0 THEN if(contains(line, '|t|'), NULL, 'no_title_marker')
                WHEN line_no = 1 THEN if(contains(line, '|a|'), NULL, 'no_abstract_marker')
                WHEN len(fields) != 6 THEN 'field_count'
                WHEN NOT (regexp_full_match(fields[2], {_INTEGER_PATTERN}) AND regexp_full_match(fields[3], {_INTEGER_PATTERN}))
                THEN 'bad_offset' END AS reason
    FROM (SELECT file_id, block_no, id, len(lines) AS line_count, unnest(lines) AS line,
                 (generate_subscripts(lines, 1) - 1)::INT AS line_no FROM blocks)),
parsed AS (
    SELECT file_id, block_no, id, string_split(lines[1], '|t|')[1] AS pmid,
           regexp_extract(lines[1], '\\|t\\|(.*)', 1) || ' ' || regexp_extract(lines[2], '\\|a\\|(.*)', 1) AS text
    FROM blocks WHERE len(lines) > 1),
mentions AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY id, line_no) AS annotation_id, id AS article_id,
           try_cast(fields[2] AS INT) AS start_pos, try_cast(fields[3] AS INT) AS end_pos, fields[4] AS mention,
           {class_of("string_split(fields[5], ',')[1]")} AS entity_class, fields[6] AS concept_id
    FROM lines WHERE line_no > 1 AND reason IS NULL)"""


def _deduplicate_spans(mentions: str) -> str:
    return f"""
    SELECT * FROM {mentions}
    QUALIFY row_number() OVER (PARTITION BY article_id, start_pos, end_pos, mention ORDER BY annotation_id) = 1"""


def _resolve_text_conflicts(mentions: str) -> str:
    return _deduplicate_spans(
        f"(SELECT * FROM {mentions} QUALIFY {_PRECEDENCE} = min({_PRECEDENCE}) OVER (PARTITION BY mention))"
    )


def _count_concept_classes(mentions: str) -> str:
    return f"""(SELECT concept_id, entity_class, count(*) AS n, min(annotation_id) AS first_id
                FROM {mentions} WHERE concept_id != '-1' GROUP BY ALL)"""


def _resolve_concept_conflicts(mentions: str) -> str:
    return f"""
    SELECT m.* REPLACE (coalesce(majority, entity_class) AS entity_class)
    FROM {mentions} m
    LEFT JOIN (SELECT concept_id, first(entity_class ORDER BY n DESC, first_id) AS majority
               FROM {_count_concept_classes(mentions)} GROUP BY ALL) USING (concept_id)"""


def _refine_mentions(mentions: str, texts: str) -> str:
    return f"""
    WITH tokens AS MATERIALIZED ({token_table(texts)}),
    started AS MATERIALIZED (
        SELECT m.*, t.token_no AS first_token
        FROM {mentions} m JOIN tokens t ON t.id = m.article_id AND t.start_pos = m.start_pos),
    covered AS MATERIALIZED (
        SELECT m.*, t.token_no AS last_token, unnest(range(first_token, t.token_no + 1)) AS token_no
        FROM started m JOIN tokens t ON t.id = m.article_id AND t.end_pos = m.end_pos),
    trimmed AS (
        SELECT m.annotation_id, m.article_id, m.entity_class, min(t.start_pos) AS start_pos, m.end_pos
        FROM covered m JOIN tokens t ON t.id = m.article_id AND t.token_no = m.token_no
        WHERE t.token_no = last_token
           OR {lower("t.token")} NOT IN (SELECT word FROM word_tags WHERE pos_tag IN ('ADP', 'DET', 'CCONJ'))
        GROUP BY ALL)
    SELECT trimmed.*, substr(text, start_pos + 1, end_pos - start_pos) AS entity_text
    FROM trimmed JOIN {texts} ON id = article_id
    WHERE length(entity_text) > 2 AND {lower("entity_text")} NOT IN {STOP_MENTIONS}"""


def _attach_entities(mentions: str, entity: str) -> str:
    return f"""
SELECT file_id, block_no, pmid, text, coalesce(entities, []) AS entities
FROM parsed LEFT JOIN (SELECT article_id AS id, list({entity} ORDER BY start_pos, annotation_id) AS entities
                       FROM {mentions} GROUP BY ALL) USING (id)"""


_STAGES = f"""
text_resolved AS MATERIALIZED ({_resolve_text_conflicts("mentions")}),
concept_resolved AS MATERIALIZED ({_resolve_concept_conflicts("text_resolved")}),
overlaps_removed AS MATERIALIZED ({remove_overlaps("concept_resolved", "annotation_id")})"""

_RAW_ENTITY = "{'start': start_pos, 'end': end_pos, 'text': mention, 'type': entity_class, 'concept_id': concept_id}"

PARSED_CORPUS = f"""
WITH {_CORPUS}
SELECT file_id, block_no, pmid, text, coalesce(entities, []) AS entities
FROM parsed LEFT JOIN (SELECT article_id AS id, list({_RAW_ENTITY} ORDER BY annotation_id) AS entities
                       FROM mentions GROUP BY ALL) USING (id)"""

CORPUS_REJECTS = f"WITH {_CORPUS} SELECT file_id, block_no, line_no, reason, line FROM lines WHERE reason IS NOT NULL"

CLEANED_CORPUS = f"""
WITH {_CORPUS}, {_STAGES}, refined AS ({_refine_mentions("overlaps_removed", "parsed")})
{_attach_entities("refined", "{'text': entity_text, 'type': entity_class, 'start': start_pos, 'end': end_pos}")}"""

UNREFINED_CORPUS = (
    f"WITH {_CORPUS}, {_STAGES} {_attach_entities('overlaps_removed', _RAW_ENTITY)}"
)

MAPPED_TYPES = f"""
SELECT annotation_id, string_split(type_ids, ',')[1] AS first_type, {class_of("first_type")} AS entity_class
FROM annotations"""

AMBIGUOUS_TEXTS = f"""
WITH {MENTIONS}
SELECT mention, list(entity_class ORDER BY {_PRECEDENCE}) AS classes, classes[1] AS winner,
       first(n ORDER BY {_PRECEDENCE}) AS winning_rows, (sum(n) - winning_rows)::BIGINT AS losing_rows
FROM (SELECT mention, entity_class, count(*) AS n FROM mentions GROUP BY ALL)
GROUP BY mention HAVING count(*) > 1"""

NORMALIZED_TEXT_CONFLICTS = f"""
WITH {MENTIONS}
SELECT {lower(strip("mention"))} AS normal_text, count(*) AS annotation_count,
       count(DISTINCT mention)::INT AS spellings, count(DISTINCT entity_class)::INT AS class_count,
       first(entity_class ORDER BY {_PRECEDENCE}) AS winner,
       count(DISTINCT (mention, entity_class)) = count(DISTINCT mention) AS hidden
FROM mentions GROUP BY 1 HAVING class_count > 1"""

DISTINCT_SPANS = f"WITH {MENTIONS} {_deduplicate_spans('mentions')}"

TEXT_RESOLVED_MENTIONS = f"WITH {MENTIONS} {_resolve_text_conflicts('mentions')}"

AMBIGUOUS_CONCEPTS = f"""
WITH {MENTIONS}
SELECT concept_id, count(*)::INT AS class_count, sum(n)::BIGINT AS annotation_count,
       first(entity_class ORDER BY n DESC, first_id) AS majority_class, max(n) AS majority_count,
       list(n ORDER BY n DESC)[2] = max(n) AS tied
FROM {_count_concept_classes("mentions")} GROUP BY concept_id HAVING count(*) > 1"""

CONCEPT_RESOLVED_MENTIONS = f"""
WITH {MENTIONS},
marked AS (SELECT annotation_id, concept_id, entity_class AS old_class, entity_class FROM mentions)
{_resolve_concept_conflicts("marked")}"""

_CLINICAL_RANK = """(coalesce(list_position(['SYMPTOM', 'DISEASE', 'ORGANISM', 'CHEMICAL', 'DRUG', 'GENE_PROTEIN'],
                                            mapped_class), 7), mapped_class)"""

CLINICALLY_RECONCILED_MENTIONS = f"""
WITH mapped AS (
    SELECT annotation_id, article_id, start_pos, end_pos, mention,
           CASE first_type WHEN 'T901' THEN 'ORGANISM' WHEN 'T903' THEN 'POPULATION' WHEN 'T904' THEN 'DEVICE'
                           ELSE {class_of("first_type")} END AS mapped_class,
           mapped_class AS entity_class, concept_id
    FROM (SELECT *, string_split(type_ids, ',')[1] AS first_type FROM annotations)),
winning AS (
    SELECT * FROM mapped QUALIFY rank() OVER (PARTITION BY {lower(strip("mention"))} ORDER BY {_CLINICAL_RANK}) = 1),
survivors AS ({_deduplicate_spans("winning")})
{_resolve_concept_conflicts("survivors")}"""

# Three passes are spelled out, one more than the query takes, to show that the third changes nothing.
STABLE_MENTIONS = f"""
WITH {MENTIONS},
text_1 AS ({_resolve_text_conflicts("mentions")}), pass_1 AS ({_resolve_concept_conflicts("text_1")}),
text_2 AS ({_resolve_text_conflicts("pass_1")}), pass_2 AS ({_resolve_concept_conflicts("text_2")}),
text_3 AS ({_resolve_text_conflicts("pass_2")}), pass_3 AS ({_resolve_concept_conflicts("text_3")})
SELECT annotation_id, coalesce(c.entity_class, b.entity_class, a.entity_class, m.entity_class) AS entity_class,
       CASE WHEN a.mention IS NULL THEN 1 WHEN b.mention IS NULL THEN 2 WHEN c.mention IS NULL THEN 3 END
       AS removed_in_round
FROM mentions m LEFT JOIN pass_1 a USING (annotation_id) LEFT JOIN pass_2 b USING (annotation_id)
LEFT JOIN pass_3 c USING (annotation_id)"""

NON_OVERLAPPING_MENTIONS = remove_overlaps(
    "(SELECT annotation_id, article_id, start_pos, end_pos, mention FROM annotations)",
    "annotation_id",
)

RECONCILED_MENTIONS = f"WITH {MENTIONS}, {_STAGES} SELECT * FROM overlaps_removed"

REFINED_MENTIONS = f"""
WITH {MENTIONS}, {ARTICLE_TEXTS}
SELECT * EXCLUDE (entity_class) FROM ({_refine_mentions("mentions", "article_texts")})"""

CLEANING_FUNNEL = f"""
WITH {MENTIONS}, {ARTICLE_TEXTS}, {_STAGES},
refined AS MATERIALIZED ({_refine_mentions("overlaps_removed", "article_texts")}),
stages(stage_no, stage, mentions_left, articles_left, changed, conflicts) AS (
    SELECT 1, 'mapped', count(*), count(DISTINCT article_id), 0, 0 FROM mentions
    UNION ALL
    SELECT 2, 'text_resolved', count(*), count(DISTINCT article_id), 0,
           (SELECT count(*) FROM (SELECT 1 FROM mentions GROUP BY mention HAVING count(DISTINCT entity_class) > 1))
    FROM text_resolved
    UNION ALL
    SELECT 3, 'concept_resolved', count(*), count(DISTINCT n.article_id),
           count(*) FILTER (n.entity_class != o.entity_class),
           (SELECT count(*) FROM (SELECT 1 FROM {_count_concept_classes("text_resolved")}
                                  GROUP BY concept_id HAVING count(*) > 1))
    FROM concept_resolved n JOIN text_resolved o USING (annotation_id)
    UNION ALL
    SELECT 4, 'overlaps_removed', count(*), count(DISTINCT article_id), 0, 0 FROM overlaps_removed
    UNION ALL
    SELECT 5, 'refined', count(*), count(DISTINCT n.article_id), count(*) FILTER (n.start_pos != o.start_pos), 0
    FROM refined n JOIN overlaps_removed o USING (annotation_id))
SELECT stage_no, stage, mentions_left, articles_left,
       coalesce(lag(mentions_left) OVER (ORDER BY stage_no) - mentions_left, 0) AS removed, changed, conflicts
FROM stages"""

DOCUMENT_TOKENS = f"""
SELECT id AS doc_id, token_no, start_pos, end_pos, token
FROM ({token_table("(SELECT doc_id AS id, text FROM documents)")})"""

TOKEN_ALIGNMENT = f"""
WITH {ARTICLE_TEXTS}, tokens AS MATERIALIZED ({token_table("article_texts")})
SELECT annotation_id,
       CASE WHEN text IS NULL THEN 'no_article'
            WHEN NOT (0 <= m.start_pos AND m.start_pos < m.end_pos AND m.end_pos <= length(text)) THEN 'out_of_range'
            WHEN a.token_no IS NULL OR z.token_no IS NULL THEN 'misaligned' ELSE 'aligned' END AS status,
       if(status = 'aligned', a.token_no, NULL) AS first_token, if(status = 'aligned', z.token_no, NULL) AS last_token,
       if(status LIKE '%aligned', substr(text, m.start_pos + 1, m.end_pos - m.start_pos) = mention, NULL) AS text_agrees
FROM annotations m
LEFT JOIN article_texts x ON x.id = m.article_id
LEFT JOIN tokens a ON a.id = m.article_id AND a.start_pos = m.start_pos
LEFT JOIN tokens z ON z.id = m.article_id AND z.end_pos = m.end_pos"""
