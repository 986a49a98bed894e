"""Jobs for model training, evaluation and batch inference."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.classes import DEFAULT_CLASS_RULES
from spanmill.functions.logits import label_name, top_label, top_probability
from spanmill.functions.tags import IGNORED_LABEL
from spanmill.jobs import model_output
from spanmill.jobs.cleaning import clean_corpus_blocks
from spanmill.jobs.datasets import write_training_set
from spanmill.jobs.result import JobResult, finish_job
from spanmill.ml.encoder import EncoderTagger
from spanmill.ml.phrases import classify_phrases, train_phrase_classifier
from spanmill.ml.run_log import RunLog
from spanmill.ml.tagger import TokenTagger, train_tagger
from spanmill.operators.balance import class_weights
from spanmill.operators.bio import LabelSet, to_bio
from spanmill.operators.evaluation import (
    count_matching_tags,
    compute_class_scores,
    compute_overall_scores,
)
from spanmill.operators.matching import add_phrase_keys
from spanmill.operators.ordering import rank_within_groups
from spanmill.operators.spans import ENGLISH_FUNCTION_WORDS, article_texts
from spanmill.operators.splits import stratified_split
from spanmill.operators.training_log import select_best_epoch, extract_training_curves
from spanmill.sources.corpus import read_blocks
from spanmill.sources.datasets import read_documents, read_raw_documents, read_sequences
from spanmill.sources.dictionary import read_dictionary
from spanmill.sources.storage import exists, materialize, observe_metrics
from spanmill.sources.tables import read_parquet, get_table_path, write_output

_METRICS = ("precision", "recall", "f1", "accuracy")


def train_token_classifier(
    spark: SparkSession,
    splits: str | Mapping[str, str],
    dataset_path: str,
    model_dir: str,
    dataset_format: str = "json",
    epochs: int = 3,
    feature_bits: int = 16,
) -> JobResult:
    """Train a tagger with the dataset's class weights, select the best epoch on validation, and tag the test split.

    Every epoch is checkpointed as a candidate model, so an interrupted run resumes on restart. Test predictions
    come from the saved model.
    """
    sequences = read_sequences(spark, splits)
    weights = class_weights(read_documents(spark, dataset_path, dataset_format))
    history = train_tagger(
        sequences, model_dir, weights, epochs=epochs, feature_bits=feature_bits
    )

    tagger = TokenTagger.load(spark, model_dir)
    predictions = (
        sequences.filter("split_name = 'test'")
        .withColumn("predicted", tagger.tags("tokens"))
        .selectExpr(
            "seq_id",
            "posexplode(arrays_zip(tokens, ner_tags, predicted)) AS (token_no, tagged)",
        )
        .select("seq_id", "token_no", "tagged.*")
        .toDF("seq_id", "token_no", "token", "gold_tag", "predicted_tag")
    )
    return finish_job("train token classifier", predictions, {"history": history})


def log_training_run(
    spark: SparkSession,
    run_id: int,
    splits: str | Mapping[str, str],
    dataset_path: str,
    model_dir: str,
    log_dir: str,
    dataset_format: str = "json",
    epochs: int = 15,
) -> JobResult:
    """Train a tagger as in :func:`train_token_classifier`, writing two log entries after each epoch.

    ``log_dir`` contains the ``entries``, ``curves`` and ``best_epochs`` of all runs. The best epoch is saved as the
    model. Returns this run's log entries.
    """
    sequences = read_sequences(spark, splits)
    run_log = RunLog(spark, f"{log_dir}/entries")
    weights = class_weights(read_documents(spark, dataset_path, dataset_format))
    history = train_tagger(
        sequences,
        model_dir,
        weights,
        epochs=epochs,
        on_epoch=partial(run_log.record, run_id),
    )
    write_output(extract_training_curves(run_log.read()), log_dir, "curves")
    write_output(select_best_epoch(run_log.read()), log_dir, "best_epochs")
    best_epoch_metrics = next(entry for entry in history if entry["chosen"])
    return finish_job(
        "log training run",
        run_log.read().filter(F.col("run_id") == run_id),
        best_epoch_metrics,
    )


def judge_tagger(
    spark: SparkSession,
    model_dir: str,
    splits: str | Mapping[str, str],
    output_dir: str,
) -> JobResult:
    """Write a saved tagger's logits for the held-out splits and evaluate them using the tagger's label set.

    Logits are written to ``validation`` and ``test`` under ``output_dir`` in the stored model output format, with one
    piece per token. ``evaluate_predictions`` and ``token_confusion_matrix`` run on the test split;
    ``confidence_threshold_sweep`` and ``calibrate_confidence`` run on the validation split. Returns the logits and
    prediction for every token.
    """
    tagger = TokenTagger.load(spark, model_dir)
    sequences = read_sequences(spark, splits, spread=True)
    logits_df = (
        sequences.withColumns(
            {
                "gold": LabelSet(tagger.labels).ids("ner_tags"),
                "logits": tagger.logits("tokens"),
            }
        )
        .selectExpr(
            "seq_id",
            "split_name",
            "posexplode(arrays_zip(gold, logits)) AS (piece_no, token)",
        )
        .selectExpr(
            "seq_id AS article_id",
            f"{tagger.epoch} AS epoch",
            "piece_no",
            "piece_no AS start_pos",
            "piece_no + 1 AS end_pos",
            f"coalesce(token.gold, {IGNORED_LABEL}) AS gold_label",
            "token.logits",
            "split_name",
        )
    )
    evaluators_by_split = {
        "validation": (
            model_output.confidence_threshold_sweep,
            model_output.calibrate_confidence,
        ),
        "test": (
            model_output.evaluate_predictions,
            model_output.token_confusion_matrix,
        ),
    }
    split_dfs = []
    for split, evaluators in evaluators_by_split.items():
        split_dfs.append(
            write_output(
                logits_df.filter(F.col("split_name") == split), output_dir, split
            )
        )
        model_output.save_labels(spark, f"{output_dir}/{split}", tagger.labels)
        for evaluator in evaluators:
            write_output(
                evaluator(spark, f"{output_dir}/{split}"),
                output_dir,
                evaluator.__name__,
            )

    predictions = DataFrame.union(*split_dfs).select(
        *map(
            F.expr,
            (
                "article_id AS seq_id",
                "piece_no AS token_no",
                "split_name",
                "gold_label",
                "logits",
            ),
        ),
        label_name(top_label(), tagger.labels).alias("predicted_tag"),
        top_probability(tagger.labels).alias("confidence"),
    )
    return finish_job(
        "judge tagger",
        predictions,
        {"epoch": tagger.epoch, "labels": len(tagger.labels)},
    )


def train_from_corpus(
    spark: SparkSession,
    corpus_path: str,
    work_dir: str,
    function_words: Collection[str] = ENGLISH_FUNCTION_WORDS,
    corpus_format: str = "text",
) -> JobResult:
    """Clean, split and tag a raw corpus, then train a tagger and compute its per-class scores on the test split.

    Writes the ``cleaned`` dataset, the ``training`` set and the ``model`` under ``work_dir``.
    """
    cleaned = clean_corpus_blocks(
        read_blocks(spark, corpus_path, corpus_format),
        function_words,
        DEFAULT_CLASS_RULES,
    )
    ranked_df = materialize(
        rank_within_groups(cleaned.rows, [], ["file_id", "block_no"])
    )
    write_output(
        ranked_df.select(*cleaned.rows.columns),
        f"{work_dir}/cleaned",
        "documents",
        "json",
    )

    documents = stratified_split(
        ranked_df.selectExpr("rank_no AS doc_no", "pmid", "text", "entities")
    )
    tagged_df = materialize(to_bio(documents).drop("text", "entities"))
    training_set = write_training_set(documents, tagged_df, f"{work_dir}/training")
    sequences = tagged_df.withColumnRenamed("doc_no", "seq_id")
    model_dir = f"{work_dir}/model"
    history = train_tagger(sequences, model_dir, class_weights(ranked_df))

    pred_col = TokenTagger.load(spark, model_dir).tags("tokens").alias("predicted_tags")
    scores = compute_class_scores(
        sequences.filter("split_name = 'test'").select(
            F.expr("ner_tags AS gold_tags"), pred_col
        )
    )
    return finish_job(
        "train from corpus",
        scores,
        {**cleaned.figures, **training_set.figures, "history": history},
    )


def overfit_sanity_check(
    spark: SparkSession,
    splits: str | Mapping[str, str],
    check_dir: str,
    sample_size: int = 8,
    passes: int = 50,
) -> JobResult:
    """Fit a new, unweighted tagger to the first ``sample_size`` training sequences and evaluate it on that sample.

    Scores should be near perfect if the training code is correct. The throwaway model is written to ``check_dir``.
    """
    train_df = read_sequences(spark, splits).filter("split_name = 'train'")
    sample = materialize(train_df.orderBy("seq_id").limit(sample_size))
    train_tagger(sample, check_dir, validate=False, epochs=1, passes=passes)

    pred_col = TokenTagger.load(spark, check_dir).tags("tokens").alias("predicted_tags")
    tagged = sample.select(
        "seq_id",
        F.size("tokens").alias("token_count"),
        F.expr("ner_tags AS gold_tags"),
        pred_col,
    )
    scores = compute_overall_scores(tagged).select(*_METRICS).collect()[0].asDict()
    return finish_job(
        "overfit sanity check",
        tagged.withColumn("correct_tokens", count_matching_tags()),
        scores,
    )


def _load_tagger(spark: SparkSession, model_dir: str) -> TokenTagger | EncoderTagger:
    is_encoder = exists(spark, get_table_path(model_dir, "encoder_weights"))
    return (
        EncoderTagger(spark, model_dir)
        if is_encoder
        else TokenTagger.load(spark, model_dir)
    )


def _write_records(
    job_name: str,
    tagger: TokenTagger | EncoderTagger,
    documents: DataFrame,
    output_dir: str,
    compression: str,
) -> JobResult:
    model_info = {"model": tagger.status} if isinstance(tagger, EncoderTagger) else {}
    records, observation = observe_metrics(
        documents.toDF("doc_id", "original_text").withColumn(
            "extracted_entities", tagger.entities("original_text")
        ),
        documents=F.count("*"),
        entities=F.expr("coalesce(sum(size(extracted_entities)), 0)"),
    )
    output_df = write_output(
        records, output_dir, "records", "json", compression=compression
    )
    return finish_job(job_name, output_df, observation.get | model_info)


def build_entity_database(
    spark: SparkSession,
    model_dir: str,
    articles_path: str,
    output_dir: str,
    compression: str = "none",
) -> JobResult:
    """Tag every article with a saved tagger or a pretrained encoder, and write JSON records to ``output_dir/records``.

    Each record has ``doc_id, original_text, extracted_entities``. A missing or unreadable model raises
    :class:`~spanmill.ml.training.ModelError` before anything is written. For an encoder, the ``model`` metric is
    ``fine-tuned``, or ``base`` if no adapters were available. The records are many times larger than the input
    texts, so consider ``compression="gzip"`` for a large database.
    """
    tagger = _load_tagger(spark, model_dir)
    texts = article_texts(read_parquet(spark, articles_path, "articles", spread=True))
    return _write_records(
        "build entity database", tagger, texts, output_dir, compression
    )


def tag_documents(
    spark: SparkSession,
    model_dir: str,
    documents_path: str,
    output_dir: str,
    documents_format: str = "json",
    compression: str = "gzip",
) -> JobResult:
    """Tag plain ``doc_id, text`` documents and write entity records as in :func:`build_entity_database`.

    ``doc_id`` can be any string. The output is gzipped JSON Lines, or uncompressed with ``compression="none"``.
    """
    tagger = _load_tagger(spark, model_dir)
    documents = read_raw_documents(spark, documents_path, documents_format)
    return _write_records("tag documents", tagger, documents, output_dir, compression)


def record_entities(records: DataFrame) -> DataFrame:
    """Explode entity records into one row per entity."""
    return records.selectExpr("doc_id", "inline(extracted_entities)").selectExpr(
        "doc_id AS article_id",
        "start AS start_pos",
        "end AS end_pos",
        "text AS entity_text",
        "type AS entity_type",
        "score",
    )


def classify_dictionary(
    spark: SparkSession,
    dataset_path: str,
    dictionary_path: str,
    output_dir: str,
    dataset_format: str = "json",
    dictionary_format: str = "text",
) -> JobResult:
    """Classify every dictionary phrase, and write the ``model`` and the classified ``dictionary`` to ``output_dir``."""
    train_phrase_classifier(
        read_documents(spark, dataset_path, dataset_format), f"{output_dir}/model"
    )
    phrases = (
        add_phrase_keys(read_dictionary(spark, dictionary_path, dictionary_format))
        .select("phrase_key")
        .distinct()
    )
    classified_df, observation = observe_metrics(
        classify_phrases(spark, f"{output_dir}/model", phrases),
        phrases=F.count("*"),
        seen=F.count_if("seen"),
    )
    return finish_job(
        "classify dictionary",
        write_output(classified_df, output_dir, "dictionary"),
        observation.get,
    )
