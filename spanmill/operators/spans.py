"""Validate and align mentions against their source text. ``texts`` is a DataFrame of ``article_id, text``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.functions.text import (
    SPACE_PATTERN,
    TOKEN_PATTERN,
    WORD_CHARACTER_PATTERN,
    article_text,
    strip,
    token_count,
)
from spanmill.functions.tokens import token_spans, token_starts_by_page
from spanmill.operators.joins import collect_bounded

# Part-of-speech tags to trim from the start of a mention: adpositions, determiners and conjunctions.
FUNCTION_WORD_TAGS = ("ADP", "DET", "CCONJ")
# English words with those tags, used as a fallback for corpora without a word tag table.
ENGLISH_FUNCTION_WORDS = tuple(
    """a about above across after against along among an and another any around at before behind below beneath beside
    between beyond both but by despite during each either every for from in into near neither no nor of on onto or
    over per some the these this those through throughout to toward towards under upon via with within
    without""".split()
)
# Stop words that are never an entity by themselves.
STOP_MENTIONS = (
    "the",
    "a",
    "an",
    "of",
    "in",
    "is",
    "was",
    "and",
    "or",
    "to",
    "for",
    "study",
    "results",
    "analysis",
)
MIN_MENTION_LENGTH = 3
DROP_REASONS = ("misaligned", "short", "stop_word")

PAGE_LENGTH = 1024
_MAX_FUNCTION_WORDS = 10_000


def article_texts(articles: DataFrame) -> DataFrame:
    """Build the ``article_id, text`` DataFrame from each article's ``title`` and ``abstract``."""
    return articles.select("article_id", article_text().alias("text"))


def tokenize(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Return one row per token with the ``key`` column, a 0-based ``token_no`` and ``start_pos, end_pos, token``."""
    tokens = documents.select(
        key, F.posexplode(token_spans(text)).alias("token_no", "span")
    )
    return tokens.select(key, "token_no", "span.*")


def _paginate_texts(texts: DataFrame) -> DataFrame:
    """Split each text into overlapping two-page windows. Page -1 is the full text, for spans longer than a page."""
    pages_sql = f"""if(octet_length(text) <= {PAGE_LENGTH}, array(text),
                 regexp_extract_all(text, '(?s).{{1,{PAGE_LENGTH}}}', 0))"""
    windows_sql = f"""concat(array(if(octet_length(text) >= {PAGE_LENGTH}, text, NULL)),
                         transform(pages, (page, i) -> concat_ws('', page, get(pages, i + 1))))"""
    return (
        texts.selectExpr("article_id", "text", f"{pages_sql} AS pages")
        .selectExpr("article_id", f"posexplode({windows_sql}) AS (position, page)")
        .filter("page IS NOT NULL")
        .selectExpr("article_id", "bigint(position - 1) AS page_no", "page")
    )


def locate_spans(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``span_text`` (null unless the span lies within a text) and ``aligned`` (whether it covers whole tokens).

    The cost of a substring is linear in its offset, so mentions are joined to pages rather than to full texts. This
    also distributes the mentions of a long text across tasks, and adaptive query execution splits any page that is
    still skewed.
    """
    page_no_sql = f"if(bigint(end_pos) - start_pos < {PAGE_LENGTH}, greatest(start_pos - 1L, 0) div {PAGE_LENGTH}, -1)"
    with_pages = (
        mentions.withColumn("page_no", F.expr(page_no_sql))
        .join(_paginate_texts(texts), ["article_id", "page_no"], "left")
        .withColumn(
            "offset",
            F.expr(
                f"int(greatest(start_pos, 0) - greatest(page_no, 0) * {PAGE_LENGTH})"
            ),
        )
        .withColumn(
            "width",
            F.expr(
                "if(0 <= start_pos AND start_pos < end_pos, end_pos - start_pos, NULL)"
            ),
        )
    )
    # Extract the span with one character of context on each side, padding the ends of the text with a space.
    with_context = with_pages.withColumn(
        "framed",
        F.expr("substr(concat(' ', page, ' '), try_add(offset, 1), try_add(width, 2))"),
    )
    mid_word_pattern = f"{WORD_CHARACTER_PATTERN}{{2}}"
    return with_context.selectExpr(
        *mentions.columns,
        "if(length(framed) - 2 = width, substr(framed, 2, width), NULL) AS span_text",
        rf"""coalesce(length(framed) - 2 = width
                      AND NOT left(framed, 2) RLIKE r'(?s){mid_word_pattern}|.{SPACE_PATTERN}'
                      AND NOT right(framed, 2) RLIKE r'(?s){mid_word_pattern}|{SPACE_PATTERN}.', false) AS aligned""",
    )


def align_to_tokens(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each mention's ``status``, its token range if aligned, and whether its span text equals ``mention``."""
    pages = texts.select(
        "article_id",
        F.posexplode(token_starts_by_page("text", PAGE_LENGTH)).alias(
            "page_no", "page"
        ),
    )
    located = (
        locate_spans(mentions, texts)
        .withColumn(
            "page_no", F.expr(f"if(aligned, int(start_pos div {PAGE_LENGTH}), 0)")
        )
        .join(
            pages.select("article_id", "page_no", "page.*"),
            ["article_id", "page_no"],
            "left",
        )
    )
    status_sql = """CASE WHEN token_starts IS NULL THEN 'no_article' WHEN span_text IS NULL THEN 'out_of_range'
                     WHEN aligned THEN 'aligned' ELSE 'misaligned' END"""
    first_token = F.expr(
        "if(aligned, tokens_before + int(array_position(token_starts, start_pos)) - 1, NULL)"
    )
    return located.withColumn("first_token", first_token).select(
        "annotation_id",
        F.expr(status_sql).alias("status"),
        "first_token",
        (F.expr("first_token - 1") + token_count("span_text")).alias("last_token"),
        F.expr("span_text = mention").alias("text_agrees"),
    )


def collect_function_words(word_tags: DataFrame) -> list[str]:
    """Collect the function words from a ``word, pos_tag`` table. These are closed word classes, so the list is small."""
    words = word_tags.filter(F.col("pos_tag").isin(*FUNCTION_WORD_TAGS)).select("word")
    return [
        row.word
        for row in collect_bounded(words, _MAX_FUNCTION_WORDS, "function words")
    ]


def trim_and_flag_mentions(
    mentions: DataFrame, texts: DataFrame, function_words: Collection[str]
) -> DataFrame:
    """Trim leading function words from each mention and flag the mentions that should be dropped.

    Updates ``start_pos`` and adds ``entity_text`` (the source text of the trimmed span), ``trimmed`` and
    ``drop_reason``, which is one of :data:`DROP_REASONS` or null. The last token of a mention is never trimmed.
    """
    words = list(function_words)
    first_token = F.regexp_extract("span_text", TOKEN_PATTERN, 0)
    tokens_with_spaces = F.regexp_extract_all(
        "span_text", F.lit(f"(?:{TOKEN_PATTERN}){SPACE_PATTERN}*"), 0
    )
    first_content_pos = F.array_position(
        F.transform("units", lambda token: F.lower(strip(token)).isin(words)), False
    )
    trimmed_text_sql = "array_join(slice(units, int(if(first_other > 0, first_other, -1)), array_size(units)), '')"
    drop_reason_sql = f"""CASE WHEN NOT aligned THEN 'misaligned'
                           WHEN length(entity_text) < {MIN_MENTION_LENGTH} THEN 'short'
                           WHEN lower(entity_text) IN {STOP_MENTIONS} THEN 'stop_word' END"""
    return (
        locate_spans(mentions, texts)
        # Tokenize only the few mentions that start with a function word.
        .withColumn(
            "units", F.when(F.lower(first_token).isin(words), tokens_with_spaces)
        )
        .withColumn("first_other", first_content_pos)
        .withColumn(
            "entity_text",
            F.expr(f"if(aligned, coalesce({trimmed_text_sql}, span_text), NULL)"),
        )
        .withColumn(
            "start_pos", F.expr("coalesce(end_pos - length(entity_text), start_pos)")
        )
        .selectExpr(
            *mentions.columns,
            "entity_text",
            "coalesce(entity_text != span_text, false) AS trimmed",
            f"{drop_reason_sql} AS drop_reason",
        )
    )


def count_drop_reasons() -> dict[str, Column]:
    """Return aggregate expressions that count the rows of :func:`trim_and_flag_mentions` by drop reason."""
    return {
        reason: F.expr(f"count_if(drop_reason = '{reason}')") for reason in DROP_REASONS
    }
