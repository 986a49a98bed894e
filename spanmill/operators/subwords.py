"""Subword encoding for a language model's fixed vocabulary (``piece_id, piece``)."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanmill.functions.tags import IGNORED_LABEL
from spanmill.functions.text import WHITE_SPACE
from spanmill.functions.tokens import nest, unnest
from spanmill.operators.bio import LabelSet
from spanmill.operators.joins import lookup_join, measure_size

# Special tokens and limits of BERT-style vocabularies.
UNKNOWN = "[UNK]"
OPENING = "[CLS]"
CLOSING = "[SEP]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100
MAX_SEQUENCE_LENGTH = 512


def tokenize_word(
    word: str, piece_ids: Mapping[str, int], unknown_id: int
) -> list[int]:
    """Tokenize a word into piece ids using greedy longest-match-first (WordPiece)."""
    if not word.strip(WHITE_SPACE):
        return []
    if len(word) > MAX_WORD_LENGTH:
        return [unknown_id]
    ids, prefix_length = [], 0
    while len(word) > prefix_length:
        piece = word
        while piece not in piece_ids:
            piece = piece[:-1]
            if len(piece) == prefix_length:
                return [unknown_id]
        ids.append(piece_ids[piece])
        word = CONTINUATION_PREFIX + word[len(piece) :]
        prefix_length = len(CONTINUATION_PREFIX)
    return ids


class SubwordVocabulary:
    """Subword tokenizer that broadcasts the vocabulary if it is small enough and falls back to joins otherwise."""

    def __init__(self, vocabulary: DataFrame):
        self._table = measure_size(vocabulary.select("piece", "piece_id"), store=False)
        vocab_df = self._table.frame
        if not self._table.fits_broadcast:
            vocab_df = vocab_df.filter(F.col("piece").isin(UNKNOWN, OPENING, CLOSING))
        piece_ids = dict(zip(*vocab_df.toArrow().to_pydict().values()))
        if missing := {UNKNOWN, OPENING, CLOSING} - piece_ids.keys():
            raise ValueError(f"the vocabulary lacks {', '.join(sorted(missing))}")
        self.unknown_id = piece_ids[UNKNOWN]
        self.opening_id = piece_ids[OPENING]
        self.closing_id = piece_ids[CLOSING]
        self._shared = (
            vocabulary.sparkSession.sparkContext.broadcast(piece_ids)
            if self._table.fits_broadcast
            else None
        )

    def cut(self, sequences: DataFrame, key: str = "seq_id") -> DataFrame:
        """Add ``pieces``, one array of piece ids per element of ``tokens``. ``key`` must uniquely identify each row."""
        if self._shared is None:
            return self._cut_by_joins(sequences, key)
        broadcast_vocab = self._shared
        unknown_id = self.unknown_id

        @F.arrow_udf("array<array<bigint>>")
        def encode_tokens(token_lists: pa.Array) -> pa.Array:
            tokens, row_indices = unnest(token_lists)
            words = tokens.dictionary_encode()
            piece_ids = broadcast_vocab.value
            pieces = [
                tokenize_word(word, piece_ids, unknown_id)
                for word in words.dictionary.to_pylist()
            ]
            return nest(
                pa.array(pieces, pa.list_(pa.int64())).take(words.indices),
                row_indices,
                len(token_lists),
            )

        return sequences.withColumn("pieces", encode_tokens("tokens"))

    def _cut_by_joins(self, sequences: DataFrame, key: str) -> DataFrame:
        """Tokenize each distinct word by joining its substrings to the vocabulary."""
        unknown_id = self.unknown_id

        @F.arrow_udf("array<bigint>")
        def encode_words(words: pa.Array, matches: pa.Array) -> pa.Array:
            pairs = zip(words.to_pylist(), matches.to_pylist())
            return pa.array(
                [
                    tokenize_word(word, dict(ids or ()), unknown_id)
                    for word, ids in pairs
                ],
                pa.list_(pa.int64()),
            )

        tokens = sequences.selectExpr(key, "posexplode(tokens) AS (token_no, word)")
        words = tokens.select("word").distinct()
        substrings = (
            words.filter(f"length(word) BETWEEN 1 AND {MAX_WORD_LENGTH}")
            .selectExpr("word", "explode(sequence(1, length(word))) AS first")
            .selectExpr("*", "explode(sequence(1, length(word) - first + 1)) AS width")
            .selectExpr(
                "word",
                f"concat(if(first = 1, '', '{CONTINUATION_PREFIX}'), substr(word, first, width)) AS piece",
            )
        )
        matches = lookup_join(substrings, self._table, "piece", "inner").groupBy("word")
        matches = matches.agg(
            F.expr("map_from_entries(collect_set(struct(piece, piece_id))) AS fitting")
        )
        encoded_words = words.join(matches, "word", "left").select(
            "word", encode_words("word", "fitting").alias("ids")
        )
        piece_lists = lookup_join(tokens, encoded_words, "word").groupBy(key)
        piece_lists = piece_lists.agg(
            F.expr("sort_array(collect_list(struct(token_no, ids))).ids AS pieces")
        )
        return sequences.join(piece_lists, key, "left").withColumn(
            "pieces", F.expr("coalesce(pieces, array())")
        )


def _align_to_pieces_sql(values_col: str, fill_value: object) -> str:
    """Build SQL that assigns each token's value to its first piece and ``fill_value`` to its remaining pieces."""
    return f"flatten(zip_with(pieces, {values_col}, (ids, value) -> transform(ids, (id, i) -> if(i = 0, value, {fill_value}))))"


def encode_sequences(
    sequences: DataFrame,
    vocabulary: SubwordVocabulary,
    labels: LabelSet,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Build model inputs (``seq_id, split_name, input_ids, labels``) for sequences whose tags are all in ``labels``.

    Only the first piece of each token is labelled. Sequences are truncated to the model's ``max_length``.
    """
    valid_sequences = sequences.filter(F.size(labels.unseen("ner_tags")) == 0)
    max_pieces = max_length - 2
    return (
        vocabulary.cut(valid_sequences)
        .withColumn("label_ids", labels.ids("ner_tags"))
        .selectExpr(
            "seq_id",
            "split_name",
            f"""concat(array({vocabulary.opening_id}L), slice(flatten(pieces), 1, {max_pieces}),
                       array({vocabulary.closing_id}L)) AS input_ids""",
            f"""concat(array({IGNORED_LABEL}), slice({_align_to_pieces_sql("label_ids", IGNORED_LABEL)}, 1, {max_pieces}),
                       array({IGNORED_LABEL})) AS labels""",
        )
    )


def build_truncation_report(
    sequences: DataFrame,
    vocabulary: SubwordVocabulary,
    max_length: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Count out-of-vocabulary words, and the pieces and entity tokens :func:`encode_sequences` truncates, per split."""
    max_pieces = max_length - 2
    truncated_tags_sql = f"slice({_align_to_pieces_sql('ner_tags', repr('O'))}, {max_pieces + 1}, length)"
    is_unknown_sql = f"size(ids) = 1 AND get(ids, 0) = {vocabulary.unknown_id} AND tokens[i] != '{UNKNOWN}'"
    return (
        vocabulary.cut(sequences)
        .withColumn("length", F.expr("size(flatten(pieces))"))
        .groupBy("split_name")
        .agg(
            F.expr("count(*) AS sequence_count"),
            F.expr("sum(length) AS piece_count"),
            F.expr(
                f"sum(size(filter(pieces, (ids, i) -> {is_unknown_sql}))) AS unknown_tokens"
            ),
            F.expr(f"count_if(length > {max_pieces}) AS truncated_sequences"),
            F.expr(f"sum(greatest(length - {max_pieces}, 0)) AS lost_pieces"),
            F.expr(
                f"sum(if(length > {max_pieces}, size(array_remove({truncated_tags_sql}, 'O')), 0)) AS lost_entity_tokens"
            ),
        )
    )


def compute_length_quantiles(
    sequences: DataFrame,
    vocabulary: SubwordVocabulary,
    percentiles: Sequence[int] = (50, 90, 95, 99),
) -> DataFrame:
    """Compute percentiles of the untruncated sequence length per split, accurate to 0.01% in rank.

    Lengths are measured in pieces and include ``[CLS]`` and ``[SEP]``.
    """
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    split_stats = (
        vocabulary.cut(sequences)
        .selectExpr("split_name", "size(flatten(pieces)) + 2 AS length")
        .groupBy("split_name")
        .agg(
            F.expr(
                f"percentile_approx(length, array({fractions_sql}), 10000) AS lengths"
            ),
            F.expr("count(*) AS sequence_count"),
            F.expr("max(length) AS max_length"),
        )
    )
    percentile_rows_sql = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), lengths)) AS (pct, piece_length)"
    return split_stats.selectExpr(
        "split_name", percentile_rows_sql, "sequence_count", "max_length"
    )
