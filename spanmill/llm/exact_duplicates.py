"""Exact deduplication using composable polynomial fingerprints.

A text's fingerprint is its length and the sum of ``byte[i] * base ** i`` modulo two primes. A chunk at byte offset
``n`` contributes its own hash times ``base ** n``, so the chunks of a large document can be hashed in separate tasks
and combined with ``sum``. Fingerprints can collide, so every candidate duplicate is compared with its group's canonical
document chunk by chunk, and mismatches are regrouped and checked again.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanmill.functions.columns import bind_once
from spanmill.llm.batches import to_byte_buffer
from spanmill.llm.corpus import document_key, text_or_empty
from spanmill.llm.findings import (
    semi_join_keys,
    attach_findings,
    join_findings,
    anti_join_keys,
)
from spanmill.operators.joins import SizedFrame, lookup_join, measure_size
from spanmill.sources.storage import materialize

CHUNK_BYTES = 1 << 16
# The two largest primes below 2 ** 31, so the sum over a chunk of up to 16 MiB fits in 64 bits.
PRIMES = (2_147_483_647, 2_147_483_629)
_BASE = 911_382_323


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def _explode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into ``chunk_no, chunk`` rows. An empty text produces one empty chunk."""

    def split_into_chunks(content: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(content), F.lit(1)), F.lit(chunk_bytes)
        )
        return F.transform(
            starts, lambda start: F.substring(content, start, chunk_bytes)
        )

    chunks = bind_once(F.col("text").cast("binary"), split_into_chunks)
    return texts.select("*", F.posexplode(chunks).alias("chunk_no", "chunk")).drop(
        "text"
    )


def _shifted_hashes(chunk_bytes: int, primes: tuple[int, int]) -> Column:
    """Return each chunk's contribution to its document's hash, one value per prime."""

    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        moduli, powers = np.array(primes), np.ones((2, 1), np.int64)
        while (n_powers := powers.shape[1]) < chunk_bytes:
            powers = np.hstack(
                [
                    powers,
                    powers
                    * [[pow(_BASE, n_powers, prime)] for prime in primes]
                    % moduli[:, None],
                ]
            )
        for chunk_numbers, chunks in batches:
            data, offsets = to_byte_buffer(chunks)
            hashes = (
                np.array(
                    [
                        powers[:, : len(chunk)] @ chunk
                        for chunk in np.split(data, offsets[1:-1])
                    ]
                )
                % moduli
            )
            shifts = [
                [pow(_BASE, chunk_no * chunk_bytes, prime) for prime in primes]
                for chunk_no in chunk_numbers.tolist()
            ]
            yield pa.FixedSizeListArray.from_arrays(
                (hashes * shifts % moduli).ravel(), 2
            ).cast(pa.list_(pa.int64()))

    return F.arrow_udf(hash_chunks, "array<bigint>")("chunk_no", "chunk")


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Return ``doc, n_rows, fingerprint`` per distinct id and text. Fingerprints are independent of ``chunk_bytes``."""
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("a chunk has between 1 byte and 16 MiB")
    texts = _select_keyed_texts(docs).withColumn("n_bytes", F.octet_length("text"))
    is_multi_chunk = F.col("n_bytes") > chunk_bytes
    repartitioned_chunks = _explode_chunks(
        texts.filter(is_multi_chunk), chunk_bytes
    ).repartition("doc", "chunk_no")
    chunks = _explode_chunks(texts.filter(~is_multi_chunk), chunk_bytes).union(
        repartitioned_chunks
    )
    # A row that occurs n times contributes each term n times, so divide the sums by the row count.
    row_count_sql = "count_if(chunk_no = 0)"
    hashes_sql = ", ".join(
        f"sum(terms[{i}]) DIV {row_count_sql} % {prime} AS hash_{i}"
        for i, prime in enumerate(primes)
    )
    return (
        chunks.select(
            "doc",
            "n_bytes",
            "chunk_no",
            _shifted_hashes(chunk_bytes, primes).alias("terms"),
        )
        .groupBy("doc", "n_bytes")
        .agg(
            F.expr(f"{row_count_sql} AS n_rows"),
            F.expr(f"struct(n_bytes, {hashes_sql}) AS fingerprint"),
        )
        .drop("n_bytes")
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: SizedFrame, chunk_bytes: int
) -> DataFrame:
    """Return each candidate ``doc`` that differs from its canonical document (``keeper``) in any chunk.

    Adaptive query execution handles the join skew when one canonical document has many duplicates.
    """
    candidate_texts = join_findings(
        _select_keyed_texts(docs), candidates, "doc"
    ).select("doc", "keeper", "text")
    chunks = materialize(_explode_chunks(candidate_texts, chunk_bytes))
    canonical_chunks = chunks.filter("doc = keeper").selectExpr(
        "keeper", "chunk_no", "chunk AS original"
    )
    chunk_pairs = chunks.filter("doc != keeper").join(
        canonical_chunks, ["keeper", "chunk_no"]
    )
    return chunk_pairs.filter("chunk != original").select("doc").distinct()


def _find_duplicates(
    docs: DataFrame, chunk_bytes: int, primes: tuple[int, int]
) -> DataFrame:
    """Return ``doc, n_rows, keeper`` for documents whose text appears in more than one row."""
    pending = materialize(compute_fingerprints(docs, chunk_bytes, primes))
    confirmed = None
    while True:
        groups = pending.groupBy("fingerprint").agg(
            F.max("doc").alias("keeper"), F.sum("n_rows").alias("rows")
        )
        candidates = measure_size(
            lookup_join(
                pending, groups.filter("rows > 1").drop("rows"), "fingerprint", "inner"
            )
        )
        collisions = measure_size(_find_hash_collisions(docs, candidates, chunk_bytes))
        matches = candidates.frame.join(
            collisions.for_join(), "doc", "left_anti"
        ).select("doc", "n_rows", "keeper")
        confirmed = (
            matches if confirmed is None else materialize(confirmed.union(matches))
        )
        if not collisions.rows:
            return confirmed
        pending = candidates.frame.join(collisions.for_join(), "doc", "left_semi").drop(
            "keeper"
        )


def mark_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, primes: tuple[int, int] = PRIMES
) -> DataFrame:
    """Add ``keep_id`` (the largest ``doc_id`` with identical text), ``group_size`` (rows with that text) and ``kept``.

    Null texts are treated as empty, and null ids sort lowest. Rows with the same id and text each count toward
    ``group_size`` and get the same values. Empty input produces empty output.
    """
    duplicates = _find_duplicates(docs, chunk_bytes, primes)
    with_sizes = lookup_join(
        duplicates,
        duplicates.groupBy("keeper").agg(F.sum("n_rows").alias("group_size")),
        "keeper",
    )
    joined, duplicate = attach_findings(docs, document_key(), with_sizes, "doc")
    output_columns = {
        "keep_id": F.coalesce(duplicate.keeper.doc_id, "doc_id"),
        "group_size": F.coalesce(duplicate.group_size, F.lit(1)),
        "kept": F.coalesce(duplicate.doc == duplicate.keeper, F.lit(True)),
    }
    return joined.withColumns(output_columns).drop(duplicate)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the largest ``doc_id``. Ties go to the row whose JSON encoding sorts first."""
    duplicates = _find_duplicates(docs, CHUNK_BYTES, PRIMES)
    untied = anti_join_keys(
        docs,
        document_key(),
        duplicates.filter("doc != keeper OR n_rows > 1").select("doc"),
    )
    tied = semi_join_keys(
        docs,
        document_key(),
        duplicates.filter("doc = keeper AND n_rows > 1").select("doc"),
    )
    tied = tied.select(document_key().alias("doc"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(F.to_json("row"))
    )
    return untied.union(
        tied.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
