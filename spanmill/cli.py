"""Command-line interface: ``python -m spanmill COMMAND ...``.

Arguments are derived from each command's signature: required parameters are positional, the rest are ``--options``.
"""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill import plans
from spanmill.functions.classes import DEFAULT_CLASS_RULES, ClassRules
from spanmill.functions.columns import format_percent
from spanmill.jobs import cleaning, datasets, feed, model_output, models
from spanmill.jobs.result import JobResult
from spanmill.ml.tagger import TokenTagger
from spanmill.operators import bio, spans
from spanmill.operators.matching import PhraseMatcher
from spanmill.session import build_session
from spanmill.sources.datasets import read_sequences
from spanmill.sources.dictionary import read_dictionary
from spanmill.sources.storage import read_json, temporary_scratch
from spanmill.sources.tables import read_parquet
from spanmill.sources.topics import open_topic
from spanmill.streaming.archive import compact_archive
from spanmill.streaming.day_archive import DayArchive
from spanmill.streaming.documents import CurrentEntities, DistinctDocuments
from spanmill.streaming.frames import ARTICLES_TOPIC, RAW_TEXT_TOPIC, UPDATES_TOPIC
from spanmill.streaming.monitoring import HourlyPhraseCounts
from spanmill.streaming.serving import ServingView
from spanmill.streaming.tagging import start_model_tagging

FEED_VIEWS = {
    "distinct-documents": DistinctDocuments,
    "current-entities": CurrentEntities,
    "hourly-counts": HourlyPhraseCounts,
    "day-archive": DayArchive,
    "serving": ServingView,
}


def clean_corpus(
    spark: SparkSession,
    corpus_path: str,
    output_dir: str,
    corpus_format: str = "text",
    word_tags_path: str = "",
    refine: bool = True,
    rules_path: str = "",
) -> JobResult:
    """Convert annotated corpus files into a cleaned JSON dataset.

    An optional JSON rules file can set type_map (type id to class), precedence (classes, highest first) and normalize.
    """
    rules = (
        ClassRules(**read_json(spark, rules_path))
        if rules_path
        else DEFAULT_CLASS_RULES
    )
    stop_words = spans.ENGLISH_FUNCTION_WORDS
    if word_tags_path:
        stop_words = spans.collect_function_words(
            read_parquet(spark, word_tags_path, "word_tags")
        )
    return cleaning.clean_corpus(
        spark,
        corpus_path,
        output_dir,
        stop_words if refine else None,
        corpus_format,
        rules,
    )


def validate_splits(spark: SparkSession, splits: str) -> DataFrame:
    """Validate tagged dataset splits before training."""
    return bio.validate_splits(read_sequences(spark, splits))


def extract(spark: SparkSession, model_dir: str, text: str) -> DataFrame:
    """Extract entities from a single text with a trained tagger."""
    entities = spark.range(1).select(
        F.inline(TokenTagger.load(spark, model_dir).entities(F.lit(text)))
    )
    return entities.select(
        "type",
        "text",
        format_percent(F.col("score")).alias("confidence"),
        "start",
        "end",
    )


def publish_articles(
    spark: SparkSession,
    articles_path: str,
    broker: str,
    quarantine_dir: str,
    topic: str = ARTICLES_TOPIC,
) -> JobResult:
    """Publish articles to a topic, keyed by pmid. The broker is kafka://host:port or a directory."""
    articles = read_parquet(spark, articles_path, "articles")
    return feed.publish_articles(
        articles, open_topic(spark, broker, topic), quarantine_dir
    )


def publish_raw_texts(
    spark: SparkSession, documents_path: str, broker: str, topic: str = RAW_TEXT_TOPIC
) -> JobResult:
    """Publish raw documents to a topic without keys. The broker is kafka://host:port or a directory."""
    return feed.publish_raw_texts(
        read_parquet(spark, documents_path, "documents"),
        open_topic(spark, broker, topic),
    )


def process_feed(
    spark: SparkSession,
    broker: str,
    dictionary_path: str,
    archive_path: str,
    checkpoint_root: str,
    dictionary_format: str = "text",
    topic: str = ARTICLES_TOPIC,
    updates_topic: str = UPDATES_TOPIC,
    starting: str = "earliest",
    live: bool = False,
    bounded: bool = False,
) -> None:
    """Match streamed articles against a dictionary and write the results to the updates topic and the archive."""
    matcher = PhraseMatcher.from_lines(
        read_dictionary(spark, dictionary_path, dictionary_format)
    )
    source = open_topic(spark, broker, topic)
    updates = open_topic(spark, broker, updates_topic)
    feed.process_feed(
        source, matcher, updates, archive_path, checkpoint_root, starting, live, bounded
    )


def follow_feed(
    spark: SparkSession,
    view: str,
    broker: str,
    dictionary_path: str,
    view_path: str,
    checkpoint: str,
    dictionary_format: str = "text",
    live: bool = False,
) -> DataFrame:
    """Maintain a materialized view of the articles topic.

    Available views are distinct-documents, current-entities, hourly-counts, day-archive and serving.
    """
    if view not in FEED_VIEWS:
        raise ValueError(
            f"there is no view {view!r}; the views are {', '.join(FEED_VIEWS)}"
        )
    matcher = PhraseMatcher.from_lines(
        read_dictionary(spark, dictionary_path, dictionary_format)
    )
    store = FEED_VIEWS[view](spark, view_path)
    messages = open_topic(spark, broker, ARTICLES_TOPIC).read_stream(checkpoint)
    store.start(messages, matcher, checkpoint, live).awaitTermination()
    return store.read()


def tag_feed(
    spark: SparkSession,
    broker: str,
    model_dir: str,
    archive_path: str,
    checkpoint: str,
    starting: str = "earliest",
    live: bool = False,
) -> None:
    """Run a trained tagger on the articles topic and append the entities to an archive."""
    messages = open_topic(spark, broker, ARTICLES_TOPIC).read_stream(
        checkpoint, starting
    )
    start_model_tagging(
        messages, model_dir, archive_path, checkpoint, live
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str = ""
) -> DataFrame | None:
    """Run a spanmill.plans query on a directory of tables and preview the result or write it to a new path."""
    result = plans.get_query(name)(spark, data_dir)
    return result.write.parquet(output_path) if output_path else result


COMMANDS: tuple[Callable, ...] = (
    clean_corpus,
    cleaning.quarantine_rejects,
    datasets.class_balance_report,
    datasets.prepare_training_set,
    validate_splits,
    datasets.list_labels,
    datasets.encode_model_inputs,
    models.overfit_sanity_check,
    models.train_token_classifier,
    models.log_training_run,
    models.judge_tagger,
    models.build_entity_database,
    models.tag_documents,
    extract,
    models.classify_dictionary,
    model_output.evaluate_predictions,
    model_output.token_confusion_matrix,
    model_output.confidence_threshold_sweep,
    model_output.calibrate_confidence,
    model_output.update_entity_database,
    model_output.extraction_table,
    publish_articles,
    publish_raw_texts,
    process_feed,
    follow_feed,
    tag_feed,
    compact_archive,
    query,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spanmill", description="Entity annotation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in COMMANDS:
        description = re.sub(r":\w+:|`", "", inspect.getdoc(func))
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(run=func)
        for name, parameter in list(inspect.signature(func).parameters.items())[1:]:
            option = f"--{name.replace('_', '-')}"
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(
                    name, type=int if parameter.annotation is int else str
                )
            elif isinstance(default, bool):
                subparser.add_argument(
                    option, default=default, action=argparse.BooleanOptionalAction
                )
            elif isinstance(default, tuple):
                subparser.add_argument(
                    option, default=default, type=type(default[0]), nargs=len(default)
                )
            else:
                subparser.add_argument(
                    option,
                    default=default,
                    type=type(default),
                    help="default: %(default)r",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, print its metrics and show the first rows of its result."""
    args = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spanmill").setLevel(logging.INFO)
    spark = build_session()
    with temporary_scratch(spark):
        result = args.pop("run")(spark, **args)
        if isinstance(result, JobResult):
            print(json.dumps(result.figures))
            result = result.rows
        if result is not None:
            result.show(truncate=60)
