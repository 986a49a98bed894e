"""DuckDB reference queries that exactly reproduce the results of :mod:`spanmill.plans.evaluation`."""

from spanmill.operators.training_log import EVALUATION_METRICS
from spanmill.plans.common_sql import (
    CLASS_WEIGHTS,
    LATEST_ENTITIES,
    PIECES,
    SCORED_ENTITIES,
    chunk_members,
    safe_divide,
)

_LABELLED = f"{PIECES}, labelled AS MATERIALIZED (SELECT * FROM pieces WHERE gold_tag IS NOT NULL)"

_MATCHED = f"""{_LABELLED},
sides AS (
    SELECT article_id, epoch, piece_no, probability, unnest(['gold', 'predicted']) AS side,
           unnest([gold_tag, predicted_tag]) AS tag, unnest([predicted_tag, gold_tag]) AS other_tag
    FROM labelled),
chunks AS MATERIALIZED (
    SELECT article_id, epoch, side, min(piece_no) AS first_piece, max(piece_no) AS last_piece, entity_class,
           bool_or(other_tag != 'O') AS overlapped, avg(probability) AS confidence
    FROM ({chunk_members("sides", "article_id, epoch, side", "piece_no", "tag")})
    GROUP BY article_id, epoch, side, chunk_no, entity_class),
matched AS (
    SELECT a.*, b.entity_class AS other_class, a.entity_class IS NOT DISTINCT FROM b.entity_class AS correct
    FROM chunks a LEFT JOIN chunks b ON a.article_id = b.article_id AND a.epoch = b.epoch
         AND a.first_piece = b.first_piece AND a.last_piece = b.last_piece AND a.side != b.side)"""

_CHUNK_COUNTS = """
    count(*) FILTER (side = 'gold') AS gold_chunks, count(*) FILTER (side = 'predicted') AS predicted_chunks,
    count(*) FILTER (side = 'predicted' AND correct) AS correct_chunks"""


def _score_columns(predicted_count: str, gold_count: str) -> str:
    return f"""{safe_divide("correct_chunks", predicted_count)} AS "precision", {safe_divide("correct_chunks", gold_count)} AS recall,
       {safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1"""


DECODED_TAGS = f"""
WITH {_LABELLED}
SELECT article_id, epoch, list(gold_tag ORDER BY piece_no) AS gold_tags,
       list(predicted_tag ORDER BY piece_no) AS predicted_tags,
       (count(*) FILTER (gold_tag = predicted_tag))::INT AS correct_pieces
FROM labelled GROUP BY article_id, epoch"""

EPOCH_SCORES = f"""
WITH {_MATCHED},
epochs AS (SELECT epoch, count(*) AS pieces, avg((gold_tag = predicted_tag)::INT) AS accuracy FROM labelled GROUP BY 1)
SELECT epoch, pieces, {_CHUNK_COUNTS}, {_score_columns("predicted_chunks", "gold_chunks")}, accuracy
FROM epochs LEFT JOIN matched USING (epoch) GROUP BY epoch, pieces, accuracy"""

CLASS_SCORES = f"""
WITH {_MATCHED}
SELECT epoch, entity_class, {_CHUNK_COUNTS}, {_score_columns("predicted_chunks", "gold_chunks")}
FROM matched GROUP BY epoch, entity_class"""

MATCHED_ENTITIES = f"""
WITH {_MATCHED}
SELECT article_id, epoch, side, first_piece, last_piece, entity_class,
       CASE WHEN correct THEN 'correct' WHEN other_class IS NOT NULL THEN 'wrong_class'
            WHEN overlapped THEN 'wrong_bounds' WHEN side = 'gold' THEN 'missed' ELSE 'spurious' END AS outcome,
       other_class
FROM matched"""

EPOCH_CHANGES = f"""
WITH {_MATCHED}, gold AS MATERIALIZED (SELECT * FROM matched WHERE side = 'gold')
SELECT a.epoch AS old_epoch, b.epoch AS new_epoch, entity_class,
       count(*) FILTER (a.correct AND b.correct) AS found_by_both,
       count(*) FILTER (b.correct AND NOT a.correct) AS gained, count(*) FILTER (a.correct AND NOT b.correct) AS lost,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS found_by_neither
FROM gold a JOIN gold b USING (article_id, entity_class, first_piece, last_piece)
WHERE a.epoch < b.epoch GROUP BY ALL"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED}
SELECT epoch, gold_tag, predicted_tag, count(*) AS pieces,
       count(*) / sum(count(*)) OVER (PARTITION BY epoch, gold_tag) AS share
FROM labelled GROUP BY epoch, gold_tag, predicted_tag"""

WEIGHTED_LOSS = f"""
WITH {_LABELLED}, {CLASS_WEIGHTS}
SELECT epoch, count(*) AS pieces, sum(w) AS weight_sum, sum(w * loss) / sum(w) AS weighted_loss, avg(loss) AS plain_loss
FROM (SELECT epoch, coalesce(weight, 1) AS w, ln(exp_sum) + peak - logits[gold_label + 1] AS loss
      FROM labelled LEFT JOIN class_weights ON type = gold_tag[3:] AND gold_tag != 'O')
GROUP BY epoch"""

THRESHOLD_SWEEP = f"""
WITH {_MATCHED},
thresholds AS (SELECT epoch, unnest(range(0, 100, 5))::INT AS threshold_pct FROM (SELECT DISTINCT epoch FROM labelled))
SELECT epoch, threshold_pct, count(*) FILTER (kept) AS kept_chunks,
       count(*) FILTER (kept AND correct) AS correct_chunks, {_score_columns("kept_chunks", "count(*) FILTER (side = 'gold')")}
FROM (SELECT *, side = 'predicted' AND confidence >= threshold_pct / 100 AS kept
      FROM thresholds LEFT JOIN matched USING (epoch))
GROUP BY epoch, threshold_pct"""

GROUPED_PIECES = f"WITH {SCORED_ENTITIES} SELECT * FROM scored_entities"

EXTRACTION_TABLE = f"""
WITH {LATEST_ENTITIES}
SELECT article_id, (row_number() OVER (PARTITION BY article_id ORDER BY first_piece))::INT AS entity_no,
       entity_class AS entity_group, entity_text AS word, printf('%.1f%%', 100 * score) AS confidence,
       start_pos, end_pos, (count(*) OVER (PARTITION BY article_id))::INT AS total_entities,
       (count(DISTINCT entity_class) OVER (PARTITION BY article_id))::INT AS unique_types
FROM latest_entities WHERE NOT is_blank"""

ENTITY_RECORDS = f"""
WITH {LATEST_ENTITIES}
SELECT article_id AS doc_id, text AS original_text, coalesce(entities, []) AS extracted_entities
FROM latest
LEFT JOIN (SELECT article_id,
                  list({{'text': entity_text, 'type': entity_class, 'score': printf('%.4f', score)::DOUBLE,
                        'start': start_pos, 'end': end_pos}} ORDER BY first_piece) AS entities
           FROM latest_entities GROUP BY 1) USING (article_id)"""

TRAINING_CURVES = " UNION ".join(
    f"""
SELECT run_id, entry_no, '{series}' AS series, epoch, {series} AS metric_value FROM trainer_log
WHERE epoch IS NOT NULL AND {series} IS NOT NULL AND {"loss" if series == "loss" else "eval_loss"} IS NOT NULL"""
    for series in ("loss", *EVALUATION_METRICS)
)

BEST_EPOCHS = """
SELECT run_id, entry_no, epoch, eval_loss, eval_f1, (count(*) OVER (PARTITION BY run_id))::INT AS evaluations
FROM (SELECT DISTINCT * FROM trainer_log) WHERE epoch IS NOT NULL AND NOT isnan(eval_loss)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY eval_loss, entry_no) = 1"""
