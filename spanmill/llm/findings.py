"""Join documents to a findings table that covers a subset of them, shuffling as little text as possible.

A small table is broadcast. For a larger one, a Bloom filter is broadcast instead and only the documents that pass it
are shuffled. The filter is a DataFrame of 64-bit cells, so no Python UDF is needed. If the filter would be saturated,
all documents are shuffled. All three strategies return the same result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanmill.llm.corpus import unique_column_name
from spanmill.operators.joins import SizedFrame, get_broadcast_limit, measure_size

# Size of one cell (a row of two numbers) as estimated by `measure_size`.
_CELL_BYTES = 32
_BITS_PER_KEY = 3
# These load factors give false positive rates of about 1% and 47%.
_KEYS_PER_CELL, _MAX_KEYS_PER_CELL = 4, 32


def _bloom_cell_and_mask(key: Column, n_cells: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_cells, reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )


def sift(df: DataFrame, table: SizedFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches in ``table`` and definite non-matches, without shuffling ``df``."""
    n_cells = min(
        table.rows // _KEYS_PER_CELL + 1,
        get_broadcast_limit(df.sparkSession) // _CELL_BYTES,
    )
    if table.fits_broadcast or table.rows > n_cells * _MAX_KEYS_PER_CELL:
        return df, df.limit(0)
    cell_name = unique_column_name(df, "cell")
    bits_name = unique_column_name(df, "bits")
    cell, mask = _bloom_cell_and_mask(F.col(on), n_cells)
    bloom_filter = F.broadcast(
        table.frame.groupBy(cell.alias(cell_name)).agg(F.bit_or(mask).alias(bits_name))
    )
    # Cast to the table's key type, since equal numbers of different widths hash differently.
    cell, mask = _bloom_cell_and_mask(
        F.col(on).try_cast(table.frame.schema[on].dataType), n_cells
    )
    might_contain = (cell == F.col(cell_name)) & (
        mask.bitwiseAND(F.bitwise_not(bits_name)) == 0
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def join_findings(
    docs: DataFrame, findings: DataFrame | SizedFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join documents to findings; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
    table = findings if isinstance(findings, SizedFrame) else measure_size(findings)
    candidates, unmatched = sift(docs, table, on)
    joined = candidates.join(table.for_join(), on, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _filter_by_keys(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    key_name = unique_column_name(docs, "finding_key")
    return join_findings(
        docs.withColumn(key_name, key), keys.toDF(key_name), key_name, how
    ).drop(key_name)


def semi_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is in the single-column DataFrame ``keys``."""
    return _filter_by_keys(docs, key, keys, "left_semi")


def anti_join_keys(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is null or not in the single-column DataFrame ``keys``."""
    return _filter_by_keys(docs, key, keys, "left_anti")


def attach_findings(
    docs: DataFrame, key: Column, findings: DataFrame, on: str, needs_text: bool = False
) -> tuple[DataFrame, Column]:
    """Left join ``findings`` where column ``on`` equals ``key``, adding the matching row as a nullable struct.

    Returns the joined DataFrame and the struct column, whose name does not collide with existing columns. Bloom
    filtering scans the documents twice, so it is only worthwhile if the text is used after the join (``needs_text``).
    """
    key_name = unique_column_name(docs, "finding_key")
    struct_name = unique_column_name(docs, "finding")
    table = measure_size(
        findings.select(F.col(on).alias(key_name), F.struct("*").alias(struct_name))
    )
    keyed_docs = docs.withColumn(key_name, key)
    if needs_text:
        return join_findings(keyed_docs, table, key_name, "left").drop(key_name), F.col(
            struct_name
        )
    return keyed_docs.join(table.for_join(), key_name, "left").drop(key_name), F.col(
        struct_name
    )
