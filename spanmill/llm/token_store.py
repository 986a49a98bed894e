"""Store tokenized documents as raw binary shards, with constant-time lookup by ``doc_id``.

A store is a directory containing:

- ``shards/*.ids``: raw little-endian token ids, in ascending ``doc_id`` order, ready to be memory-mapped;
- ``index/*.mph``: for each hash partition of the keys, a table of :data:`SLOT_DTYPE` records followed by the minimal
  perfect hash function that maps a key to its record;
- ``catalog/``: the keys and their locations as Parquet, for listing;
- ``manifest.json``, written last: the token id dtype and the committed files.

Each task attempt writes to a unique file name, so orphaned files from a lost executor are never read. Tasks open files
through ``pyarrow.fs``, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanmill.llm.batches import (
    sizes_to_offsets,
    mix64,
    cache_per_worker,
    iter_batch_slices,
)
from spanmill.llm.corpus import text_or_empty
from spanmill.llm.perfect_hash import PerfectHash
from spanmill.llm.tokenizing import (
    WordCache,
    format_ids,
    ids_type,
    load_tokenizer,
    read_tokenizer_definition,
)
from spanmill.operators.joins import get_shuffle_partitions
from spanmill.sources.storage import write_json_atomic, resolve_uri, read_json

# The fingerprint is a bijective hash of the key, so looking up a missing key never gives a false positive.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_CATALOG_SCHEMA = "doc_id bigint, offset bigint, shard int, n_tokens int, file string"
_IDS_PER_READ = 1 << 20
_WORDS_PER_CALL = 512
# Cannot occur inside a word, because a space between these characters always starts a new word.
_SEPARATOR = "\x7f \x7f\x01"


def _open_output_stream(root: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(f"{root}/{name}")
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path)


def _open(root: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(f"{root}/{name}")
    return file_system.open_input_file(path)


def _catalog_path(root: str) -> str:
    return f"{unquote(root)}/catalog"


def _index_partition_id(n_partitions: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_partitions).cast("int")


def _build_cached_encoder(definition: bytes) -> WordCache:
    """Build a caching encoder that joins words with a separator token to amortize the tokenizer's per-call overhead."""
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens([_SEPARATOR])

    def encode_words(words: list[str]) -> pa.ListArray:
        texts = (
            _SEPARATOR.join([*chunk, ""]) for chunk in batched(words, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
                for text in texts
            ]
        )
        word_ends = np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR))
        offsets = np.concatenate([[0], word_ends - np.arange(len(word_ends))])
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.delete(ids, word_ends).astype(np.int32)
        )

    return WordCache(encode_words)


def _write_shards(
    docs: DataFrame, root: str, definition: bytes, end_id: int, id_type: str
) -> DataFrame:
    get_encoder = cache_per_worker(docs.sparkSession, _build_cached_encoder, definition)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        name = f"shards/{shard:06d}-{uuid.uuid4().hex}.ids"
        with _open_output_stream(root, name) as file:
            for chunk in chain([first_chunk], chunks):
                ids = get_encoder().encode(chunk["text"])
                file.write(
                    np.insert(
                        ids.values.to_numpy().astype(id_type),
                        ids.offsets.to_numpy()[1:],
                        end_id,
                    )
                )
                sizes = ids.value_lengths().to_numpy() + 1
                *offsets, tokens_written = tokens_written + sizes_to_offsets(sizes)
                locations = {
                    "offset": offsets,
                    "shard": np.full_like(sizes, shard),
                    "n_tokens": sizes,
                }
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        **locations,
                        "file": pa.repeat(name, len(chunk)),
                    }
                )

    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        )
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .withColumn(
            "repeat", F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter("repeat = 1")
        .drop("repeat")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(write_shard, _CATALOG_SCHEMA).write.parquet(
        _catalog_path(root)
    )
    return docs.sparkSession.read.schema(_CATALOG_SCHEMA).parquet(_catalog_path(root))


def _write_index(catalog: DataFrame, root: str, n_partitions: int) -> list[dict | None]:
    def write_partition(rows: pa.Table) -> pa.Table:
        keys = rows["doc_id"].to_numpy()
        partition_id = rows["part"][0].as_py()
        perfect_hash = PerfectHash.build(keys)
        table = np.zeros(len(keys), SLOT_DTYPE)
        table[perfect_hash.slots(keys)] = np.rec.fromarrays(
            [mix64(keys), *rows.select(SLOT_DTYPE.names[1:]).columns], SLOT_DTYPE
        )
        name = f"index/{partition_id:06d}-{uuid.uuid4().hex}.mph"
        with _open_output_stream(root, name) as file:
            file.write(table.tobytes() + perfect_hash.to_bytes())
        return pa.table({"part": [partition_id], "file": [name], "n_keys": [len(keys)]})

    by_partition = (
        catalog.drop("file")
        .withColumn("part", _index_partition_id(n_partitions))
        .repartitionById(n_partitions, "part")
        .groupBy("part")
    )
    index: list[dict | None] = [None] * n_partitions
    for row in by_partition.applyInArrow(
        write_partition, "part bigint, file string, n_keys bigint"
    ).collect():
        index[row.part] = {"file": row.file, "n_keys": row.n_keys}
    return index


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    keys_per_index_file: int = 1_000_000,
) -> "TokenStore":
    """Encode full texts with the ``tokenizers`` library, append ``end_id`` to each and write them to a new directory.

    Writes at most one shard per shuffle partition, using 16-bit token ids if they all fit. A null or empty text is
    stored as just ``end_id``. Rows with a null ``doc_id`` cannot be looked up and are dropped. Rows are deduplicated by
    ``doc_id``, keeping the text that sorts first. Empty input gives an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    root = resolve_uri(docs.sparkSession, path)
    definition = read_tokenizer_definition(spark, tokenizer_path)
    id_type = (
        "<u2"
        if max(end_id, *load_tokenizer(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )
    catalog = _write_shards(docs, root, definition, end_id, id_type)

    shard_stats = catalog.groupBy("shard", "file").agg(
        F.count("*").alias("n_keys"), F.sum("n_tokens").alias("n_tokens")
    )
    shards, n_keys, n_tokens = {}, 0, 0
    for row in sorted(shard_stats.collect()):
        shards[str(row.shard)] = {"file": row.file, "start": n_tokens}
        n_keys = n_keys + row.n_keys
        n_tokens = n_tokens + row.n_tokens
    index = _write_index(
        catalog,
        root,
        max(get_shuffle_partitions(spark), n_keys // keys_per_index_file + 1),
    )
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_tokens": n_tokens,
        "shards": shards,
        "index": index,
    }
    write_json_atomic(spark, f"{path}/manifest.json", manifest)
    return TokenStore(root, manifest)


@dataclass
class TokenStore:
    """Token store reader. :meth:`get` does not need Spark, so a data loader can build a reader from the manifest."""

    root: str
    manifest: dict
    _functions: dict[int, PerfectHash] = field(default_factory=dict, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``."""
        return cls(resolve_uri(spark, path), read_json(spark, f"{path}/manifest.json"))

    def _locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return the matching keys and their records."""
        if not (entry := self.manifest["index"][partition_id]):
            return keys[:0], np.zeros(0, SLOT_DTYPE)
        with _open(self.root, entry["file"]) as file:
            if partition_id not in self._functions:
                file.seek(entry["n_keys"] * SLOT_DTYPE.itemsize)
                self._functions[partition_id] = PerfectHash.from_bytes(file.read())
            slots = np.maximum(self._functions[partition_id].slots(keys), 0)
            buffer = file.read_at(
                (np.ptp(slots) + 1) * SLOT_DTYPE.itemsize,
                slots.min() * SLOT_DTYPE.itemsize,
            )
        records = np.frombuffer(buffer, SLOT_DTYPE)[slots - slots.min()]
        is_stored = records["fingerprint"] == mix64(keys)
        return keys[is_stored], records[is_stored]

    def _read(self, shard: int, offset: int, count: int) -> np.ndarray:
        id_type = np.dtype(self.manifest["id_type"])
        with _open(self.root, self.manifest["shards"][str(shard)]["file"]) as file:
            return np.frombuffer(
                file.read_at(count * id_type.itemsize, offset * id_type.itemsize),
                id_type,
                count,
            )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Takes one index and one shard read at any store size."""
        partition_id = zlib.crc32(str(doc_id).encode()) % len(self.manifest["index"])
        _, records = self._locate(partition_id, np.array([doc_id], np.int64))
        return (
            self._read(*records[["shard", "offset", "n_tokens"]][0].item())
            if len(records)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return (
            spark.read.schema(_CATALOG_SCHEMA)
            .parquet(_catalog_path(self.root))
            .select("doc_id")
        )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each distinct ``doc_id`` in ``keys`` that exists in the index.

        ``start`` is the document's global token offset in the store. Reads of adjacent documents are coalesced.
        """
        root = self.root
        manifest = self.manifest
        n_partitions = len(self.manifest["index"])

        def locate_docs(rows: pa.Table) -> pa.Table:
            matched_keys, records = TokenStore(root, manifest)._locate(
                rows["part"][0].as_py(), rows["doc_id"].to_numpy()
            )
            return pa.table(
                {
                    "doc_id": matched_keys,
                    **{name: records[name] for name in SLOT_DTYPE.names[1:]},
                }
            )

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store = TokenStore(root, manifest)
            for batch in batches:
                doc_ids, offsets, shards, sizes = (
                    column.to_numpy().astype(np.int64) for column in batch.columns
                )
                read_boundaries = (
                    np.diff(shards)
                    | (np.diff(offsets) - sizes[:-1])
                    | np.diff(offsets // _IDS_PER_READ)
                )
                for start, end in pairwise(
                    [0, *np.flatnonzero(read_boundaries) + 1, len(batch)]
                ):
                    list_offsets = sizes_to_offsets(sizes[start:end])
                    ids = store._read(
                        shards[start], offsets[start], list_offsets[-1]
                    ).astype(np.int32)
                    columns = {
                        "doc_id": doc_ids[start:end],
                        "start": manifest["shards"][str(shards[start])]["start"]
                        + offsets[start:end],
                        "n_tokens": sizes[start:end],
                        "ids": format_ids(
                            pa.ListArray.from_arrays(
                                list_offsets.astype(np.int32), ids
                            ),
                            packed,
                        ),
                    }
                    yield pa.record_batch(columns)

        return (
            keys.select(F.col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
            .withColumn("part", _index_partition_id(n_partitions))
            .repartitionById(n_partitions, "part")
            .groupBy("part")
            .applyInArrow(
                locate_docs, "doc_id bigint, offset bigint, shard int, n_tokens int"
            )
            .repartitionById(max(len(manifest["shards"]), 1), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_tokens,
                f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type(packed)}",
            )
        )
