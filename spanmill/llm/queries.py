"""Queries that run each corpus operator on a full table in a data directory and reduce large outputs to checksums.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Models train on 80% of the ids, and ``held_out`` flags the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanmill.functions.columns import collection_literal
from spanmill.llm.bpe import BytePairEncoding
from spanmill.llm.corpus import is_held_out, read_corpus_table, text_or_empty
from spanmill.llm.decontamination import mark_contamination
from spanmill.llm.exact_duplicates import mark_exact_duplicates
from spanmill.llm.language import identify_language, train_language_model
from spanmill.llm.main_text import extract_main_text
from spanmill.llm.near_duplicates import near_duplicate_groups
from spanmill.llm.pii import find_personal_data, train_pii_detector
from spanmill.llm.pii_candidates import PII_KINDS
from spanmill.llm.pii_examples import generate_synthetic_examples
from spanmill.llm.repeated_spans import remove_repeated_spans
from spanmill.llm.token_store import TokenStore, write_token_store
from spanmill.llm.tokenizing import vocabulary_path
from spanmill.llm.toxicity import score_toxicity, train_toxicity_model
from spanmill.sources.storage import new_scratch_path


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoding = BytePairEncoding(spark, vocabulary_path("word_bpe_49k.json"))
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return docs.select(
        "doc_id", encoding.round_trip("text", packed=True).alias("coded")
    ).selectExpr(
        "doc_id",
        "length(coded.ids) DIV 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity grammar's lexicon on the labels and score each document."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = score_toxicity(docs, model).withColumns(
        {"held_out": is_held_out(), "n_clauses": F.size("clauses")}
    )
    return scored.selectExpr(
        "doc_id", "held_out", "score", "int(score >= 0.5) AS predicted", "n_clauses"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents", spread=True), similarity=0.85
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in documents with smaller ids, and summarize the result per document."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    deduped = remove_repeated_spans(docs, span=50).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""
    ranks = collection_literal(
        {kind: rank for rank, kind in enumerate(PII_KINDS)}, "map<string,int>"
    )
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            ranks[s.kind],
            s.start,
            s.end,
            F.concat_ws(":", s.kind, s.start, s.end).alias("text"),
        ),
    )
    return F.array_join(F.sort_array(keyed).text, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's ``is_certain`` PII spans, plus all spans that would be redacted."""
    detector = train_pii_detector(generate_synthetic_examples(spark))
    detected = find_personal_data(
        read_corpus_table(spark, data_dir, "documents", spread=True), detector
    )
    certain_spans = F.filter("spans", lambda span: span.is_certain)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detected.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in scratch space, and read each one back through the store's index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_store(docs, path, vocabulary_path("byte_bpe_50k.json"), end_id=2)
    store = TokenStore.open(spark, path)
    stored = store.fetch(store.keys(spark), packed=True)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages", spread=True)
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and summarize the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents", spread=True)
    return mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the largest id with identical text and the size of that duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the documents' ``lang`` labels and predict each document's language."""
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_language(
        read_corpus_table(spark, data_dir, "documents", spread=True), model
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
