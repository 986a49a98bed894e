"""Jobs that convert raw annotated corpus files into a cleaned JSON dataset."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.classes import DEFAULT_CLASS_RULES, ClassRules
from spanmill.jobs.result import JobResult, finish_job
from spanmill.operators.cleaning import (
    ReconciliationStages,
    attach_entities,
    extract_document_mentions,
    extract_document_texts,
)
from spanmill.operators.spans import (
    ENGLISH_FUNCTION_WORDS,
    count_drop_reasons,
    trim_and_flag_mentions,
)
from spanmill.sources.corpus import (
    REJECT_REASONS,
    parse_documents,
    read_blocks,
    find_rejected_lines,
)
from spanmill.sources.storage import materialize, observe_metrics
from spanmill.sources.tables import write_output


def clean_corpus_blocks(
    blocks: DataFrame, function_words: Collection[str] | None, rules: ClassRules
) -> JobResult:
    """Return the cleaned documents and metrics for :func:`clean_corpus` without writing the output."""
    documents = materialize(parse_documents(blocks, rules))
    stages = ReconciliationStages(extract_document_mentions(documents), rules)
    metrics = {
        "text_conflicts": stages.text_conflicts,
        "concept_conflicts": stages.concept_conflicts,
    }

    mentions = stages.overlaps_removed()
    if function_words is None:
        fields = dict(
            start="start_pos",
            end="end_pos",
            text="mention",
            type="entity_class",
            concept_id="concept_id",
        )
    else:
        fields = dict(
            text="entity_text", type="entity_class", start="start_pos", end="end_pos"
        )
        flagged_mentions, drop_counts = observe_metrics(
            trim_and_flag_mentions(
                mentions, extract_document_texts(documents), function_words
            ),
            **count_drop_reasons(),
        )
        valid_mentions = flagged_mentions.filter("drop_reason IS NULL")
        mentions = materialize(
            valid_mentions.select("annotation_id", "article_id", *fields.values())
        )
        metrics |= drop_counts.get

    return JobResult(attach_entities(documents, mentions, **fields), metrics)


def clean_corpus(
    spark: SparkSession,
    corpus_path: str,
    output_dir: str,
    function_words: Collection[str] | None = ENGLISH_FUNCTION_WORDS,
    corpus_format: str = "text",
    rules: ClassRules = DEFAULT_CLASS_RULES,
) -> JobResult:
    """Parse a corpus, resolve annotation conflicts and overlaps, and write JSON records to ``output_dir/documents``.

    Each record contains ``pmid, text, entities`` and its position in the corpus. If ``function_words`` is given, spans
    are also aligned to the text, trimmed of those words and filtered for noise. If it is ``None``, spans keep their
    original boundaries and concept ids.
    """
    cleaned = clean_corpus_blocks(
        read_blocks(spark, corpus_path, corpus_format), function_words, rules
    )
    return finish_job(
        "clean corpus",
        write_output(cleaned.rows, output_dir, "documents", "json"),
        cleaned.figures,
    )


def quarantine_rejects(
    spark: SparkSession, corpus_path: str, output_dir: str, corpus_format: str = "text"
) -> JobResult:
    """Write lines rejected by the parser to ``output_dir/rejects`` and count them by reason."""
    rejects, reject_counts = observe_metrics(
        find_rejected_lines(read_blocks(spark, corpus_path, corpus_format)),
        **{
            reason: F.expr(f"count_if(reason = '{reason}')")
            for reason in REJECT_REASONS
        },
    )
    return finish_job(
        "corpus rejects",
        write_output(rejects, output_dir, "rejects"),
        reject_counts.get,
    )
