"""Match dictionary phrases in texts.

A hit is a token span that equals a phrase's tokens, case-insensitively by default. Nested, overlapping and repeated
hits are all returned. A hit has the fields ``start_pos, end_pos`` (end exclusive), ``entity_text`` (the original
text) and ``phrase_key``.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from spanmill.functions.sieve import (
    PhraseBloomFilter,
    build_bloom_masks,
    bloom_shard_count,
    sieve_words,
)
from spanmill.functions.slices import SLICE_BYTES, sliced_udf
from spanmill.functions.text import phrase_key, token_count
from spanmill.functions.tokens import nest
from spanmill.operators.joins import (
    SizedFrame,
    lookup_join,
    measure_size,
    replicate,
    scatter,
    get_shuffle_partitions,
)
from spanmill.sources.storage import materialize

# The entity type assigned to every hit from an untyped dictionary.
ENTITY_TYPE = "ENTITY"
HITS_TYPE = (
    "array<struct<start_pos:int,end_pos:int,entity_text:string,phrase_key:string>>"
)
_HIT_FIELDS = ["start_pos", "end_pos", "entity_text", "phrase_key"]
# A stream's hot keys cannot be counted in advance. Frequent phrases are short and there are few short phrases,
# so those get the most salt values.
_STREAM_PARTS = "if(length(phrase_key) <= 8, 32, 2)"
# Groups per shuffle partition when attaching hits to rows, so that each group is a small part of a task's input.
_GATHER_GROUPS_PER_PARTITION = 64


def add_phrase_keys(dictionary: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Add ``phrase_key`` to the dictionary lines, dropping those with no tokens."""
    return dictionary.withColumn(
        "phrase_key", phrase_key("phrase", case_sensitive)
    ).where("phrase_key != ''")


def aggregate_dictionary_phrases(dictionary: DataFrame) -> DataFrame:
    """Aggregate ``phrase, edition`` lines to one row per phrase, with its token count, line count and first edition."""
    return (
        add_phrase_keys(dictionary)
        .groupBy("phrase_key")
        .agg(
            F.max(token_count("phrase")).alias("token_count"),
            F.count("*").alias("line_count"),
            F.min("edition").alias("first_edition"),
        )
    )


def _build_prefilters_distributed(
    phrase_keys: SizedFrame,
) -> Iterator[PhraseBloomFilter]:
    """Build Bloom filter shards on the cluster and collect them one at a time, as at most one row per bitset word."""
    num_words = sieve_words(phrase_keys.figures["prefixes"])
    num_shards = bloom_shard_count(phrase_keys.figures["prefixes"])

    def build_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_bloom_masks(batch["phrase_key"], num_words, num_shards)
            for batch in batches
        )

    grouped_masks = phrase_keys.frame.mapInArrow(
        build_masks, "shard bigint, word bigint, mask bigint"
    ).groupBy("shard", "word")
    merged_masks = materialize(
        grouped_masks.agg(F.bit_or("mask").alias("mask")).sortWithinPartitions("shard")
    )
    for shard in range(num_shards):
        shard_masks = merged_masks.where(f"shard = {shard}").drop("shard").toArrow()
        yield PhraseBloomFilter(
            PhraseBloomFilter.filled(shard_masks, num_words),
            phrase_keys.figures["longest"],
            shard,
            num_shards,
        )


def _make_scan_udf(
    spark: SparkSession,
    sieve: PhraseBloomFilter,
    known: pa.Array | None,
    case_sensitive: bool,
) -> Callable[..., Column]:
    broadcast_state = spark.sparkContext.broadcast((vars(sieve), known))

    # The known phrases are rehashed for every slice, so slices must be large enough to amortize that cost.
    @sliced_udf(
        HITS_TYPE, SLICE_BYTES if known is None else max(SLICE_BYTES, 2 * known.nbytes)
    )
    def find_phrases(texts: pa.Array) -> pa.Array:
        filter_fields, phrase_keys = broadcast_state.value
        return PhraseBloomFilter(**filter_fields).sift(
            texts, phrase_keys, case_sensitive
        )

    return find_phrases


def _gather_hits_by_digest(group: pa.Table) -> pa.Table:
    """Attach to each ``row`` in a group the deduplicated, sorted hit records that share its ``digest``."""
    is_row = group["row"].is_valid()
    rows = group.filter(is_row)
    keys = ["digest", *_HIT_FIELDS]
    hits = (
        group.filter(pc.invert(is_row))
        .group_by(keys)
        .aggregate([])
        .sort_by([(key, "ascending") for key in keys])
    )
    digests = rows["digest"].unique().sort()
    hit_columns = {name: hits[name].combine_chunks() for name in _HIT_FIELDS}
    hit_lists = nest(
        hit_columns, pc.index_in(hits["digest"], digests).to_numpy(), len(digests)
    )
    return pa.table(
        {
            "row": rows["row"],
            "hits": hit_lists.take(pc.index_in(rows["digest"], digests)),
        }
    )


class PhraseMatcher:
    """Stateless matcher for a phrase set of any size, supporting both batch and streaming DataFrames.

    Every task scans its texts with a broadcast Bloom filter (see :mod:`~spanmill.functions.sieve`). Phrases within
    the broadcast limit are broadcast with it and candidates are verified locally, which avoids a shuffle. Above the
    limit, a Spark job builds the filter shards, the texts are scanned once per shard, and a join verifies candidates.
    """

    def __init__(self, phrases: SizedFrame, case_sensitive: bool = False):
        """``phrases`` must have a ``phrase_key`` column with no empty keys."""
        phrase_keys = phrases.frame.select("phrase_key")
        if phrases.fits_broadcast:
            self._join_table, known_keys = (
                None,
                phrase_keys.toArrow()["phrase_key"].unique(),
            )
            token_counts = pc.count_substring(known_keys, " ").to_numpy() + 1
            num_words = sieve_words(int(token_counts.sum()))
            bloom_filters = [
                PhraseBloomFilter(
                    PhraseBloomFilter.filled(
                        build_bloom_masks(known_keys, num_words), num_words
                    ),
                    np.max(token_counts, initial=0),
                )
            ]
        else:
            num_tokens = F.size(F.split("phrase_key", " "))
            metrics = {
                "prefixes": F.zeroifnull(F.sum(num_tokens)),
                "longest": F.zeroifnull(F.max(num_tokens)),
            }
            self._join_table, known_keys = (
                measure_size(phrase_keys.distinct(), **metrics),
                None,
            )
            bloom_filters = _build_prefilters_distributed(self._join_table)
        self._scans = [
            _make_scan_udf(
                phrase_keys.sparkSession, bloom_filter, known_keys, case_sensitive
            )
            for bloom_filter in bloom_filters
        ]

    @classmethod
    def from_lines(
        cls, dictionary: DataFrame, case_sensitive: bool = False
    ) -> "PhraseMatcher":
        """Build a matcher from a table with one raw ``phrase`` per row."""
        phrase_keys = add_phrase_keys(dictionary, case_sensitive).select("phrase_key")
        return cls(measure_size(phrase_keys, store=False), case_sensitive)

    def candidates(
        self, documents: DataFrame, text: Column | str, *keep_columns: Column | str
    ) -> DataFrame:
        """Return all :meth:`hits` plus possible false positives, for callers that join them to the phrases anyway."""
        return reduce(
            DataFrame.union,
            (
                documents.select(*keep_columns, F.inline(scan(text)))
                for scan in self._scans
            ),
        )

    def hits(
        self, documents: DataFrame, text: Column | str, *keep_columns: Column | str
    ) -> DataFrame:
        """Return one row per hit, with ``keep_columns`` and the hit's fields."""
        candidates = self.candidates(documents, text, *keep_columns)
        if self._join_table is None:
            return candidates
        if documents.isStreaming:
            left, right = (
                side.withColumn("_parts", F.expr(_STREAM_PARTS))
                for side in (candidates, self._join_table.frame)
            )
            verified = scatter(left, "_parts").join(
                replicate(right, "_parts"), ["phrase_key", "_part"], "left_semi"
            )
        else:
            verified = lookup_join(
                candidates, self._join_table, "phrase_key", "left_semi", costly=True
            )
        return verified.select(*candidates.columns)

    def annotate(
        self, documents: DataFrame, text: Column | str, output_column: str = "hits"
    ) -> DataFrame:
        """Add an array column of each row's hits, ordered by start, then end."""
        if self._join_table is None:
            return documents.withColumn(output_column, self._scans[0](text))
        # A streaming aggregation would be stateful, whereas a grouped map works within each micro-batch.
        digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
        keyed_rows = documents.select(digest, F.struct("*"), text).toDF(
            "digest", "row", "text"
        )
        rows_and_hits = keyed_rows.drop("text").unionByName(
            self.hits(keyed_rows, "text", "digest"), allowMissingColumns=True
        )
        num_groups = _GATHER_GROUPS_PER_PARTITION * get_shuffle_partitions(
            documents.sparkSession
        )
        schema = StructType(
            [
                rows_and_hits.schema["row"],
                StructField("hits", DataType.fromDDL(HITS_TYPE)),
            ]
        )
        grouped = rows_and_hits.groupBy(F.pmod(F.xxhash64("digest"), num_groups))
        arrow_schema = to_arrow_schema(schema)
        annotated = grouped.applyInArrow(
            lambda group: _gather_hits_by_digest(group).cast(arrow_schema), schema
        )
        input_columns = (
            F.col("row")[name].alias(name)
            for name in documents.drop(output_column).columns
        )
        return annotated.select(*input_columns, F.col("hits").alias(output_column))
