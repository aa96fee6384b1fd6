"""Token ids stored as compressed byte or bit planes.

A chunk holds whole documents. Its ids are cut into fixed-size blocks; the k-th bytes (or
bits) of all ids of a block stand together in a plane, where they are far more alike than in
the ids themselves, and each plane is compressed with zstandard. Chunks are rows of a
Parquet table, so writing is atomic per task and any file system Spark can reach will do.
Beside them lies a small index: per chunk its place on the global id axis and its first and
last document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.word_cache import WordCache

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
WORDS_PER_CALL = 2000
TEXTS_PER_STEP = 128
PLANES = {"byte": 4, "bit": 32}
CHUNKS = ("part int, chunk int, first long, n_ids long, kind string, doc_ids array<long>, doc_lengths array<long>, "
          "planes array<binary>")
_encoders: dict[str, WordCache] = {}


def pack(ids: np.ndarray, kind: str = "byte") -> list[bytes]:
    """Compressed planes of 32-bit ids, block after block, lowest byte or bit first."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    out = []
    for at in range(0, len(ids), BLOCK_IDS):
        grid = np.ascontiguousarray(ids[at:at + BLOCK_IDS], dtype="<u4").view(np.uint8).reshape(-1, 4)
        planes = grid.T if kind == "byte" else np.packbits(np.unpackbits(grid, axis=1, bitorder="little").T, axis=1)
        out += [squeeze(np.ascontiguousarray(plane).tobytes()) for plane in planes]
    return out


def unpack(planes: list[bytes], n_ids: int, kind: str = "byte") -> np.ndarray:
    """The 32-bit ids that `pack` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    count, out = PLANES[kind], []
    for block, at in enumerate(range(0, n_ids, BLOCK_IDS)):
        size = min(BLOCK_IDS, n_ids - at)
        rows = np.stack([np.frombuffer(expand(x), np.uint8) for x in planes[block * count:(block + 1) * count]])
        if kind == "bit":
            rows = np.packbits(np.unpackbits(rows, axis=1, count=size).T, axis=1, bitorder="little").T
        out.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(out) if out else np.zeros(0, "<u4")


def library_encoder(path: str) -> WordCache:
    """An encoder over a tokenizer file of the tokenizers library, kept between tasks."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        # Words come in split already.
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        # Byte-level tokens are written with one character for each byte.
        token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, i in tokenizer.get_vocab().items():
            token_bytes[i] = len(token)

        def encode(words: list[str]) -> list[bytes]:
            """Ids of single words. Many go into one call, whose ids are cut at the words' byte lengths."""
            coded = []
            for at in range(0, len(words), WORDS_PER_CALL):
                some = words[at:at + WORDS_PER_CALL]
                ids = np.array(tokenizer.encode_batch_fast([some], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
                ends = np.cumsum([len(word.encode()) for word in some])
                cuts = (4 * (np.searchsorted(np.cumsum(token_bytes[ids]), ends) + 1)).tolist()
                data = ids.tobytes()
                coded += [data[a:b] for a, b in zip([0, *cuts], cuts)]
            return coded

        _encoders[path] = WordCache(encode)
    return _encoders[path]


def write_token_planes(docs: DataFrame, tokenizer_path: str, out_dir: str, end_id: int, kind: str = "byte",
                       id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, end it with `end_id` and write all ids in ascending id order.

    Null and empty texts give their end id alone. Rows with equal ids are kept and stand
    side by side, ordered by text. An empty table writes empty tables. A document longer
    than a chunk gets a chunk of its own; none is cut.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(SparkFiles.get(name))
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        ids: list[bytes] = []
        keys: list[int] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal chunk, first, ids, keys, held
            row = {"part": part, "chunk": chunk, "first": first, "n_ids": held, "kind": kind, "doc_ids": keys,
                   "doc_lengths": [len(x) // 4 for x in ids],
                   "planes": pack(np.frombuffer(b"".join(ids), "<u4"), kind)}
            chunk, first, ids, keys, held = chunk + 1, first + held, [], [], 0
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                ("kind", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())),
                ("planes", pa.list_(pa.binary()))]))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                some = batch.slice(at, TEXTS_PER_STEP)
                for key, coded in zip(some["id"].to_pylist(), encode([x or "" for x in some["text"].to_pylist()])):
                    if held and held + len(coded) // 4 >= CHUNK_IDS:
                        yield flush()
                    keys.append(key)
                    ids.append(coded + end)
                    held += len(coded) // 4 + 1
        if held:
            yield flush()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").repartitionByRange(parts, "id")
     .sortWithinPartitions("id", "text").mapInArrow(write, CHUNKS)
     .write.option("compression", "uncompressed").parquet(f"{out_dir}/chunks"))
    chunks = spark.read.parquet(f"{out_dir}/chunks")
    (chunks.join(F.broadcast(_part_starts(chunks)), "part")
     .select("part", "chunk", (F.col("before") + F.col("first")).alias("start"), "n_ids",
             F.element_at("doc_ids", 1).alias("first_doc"), F.element_at("doc_ids", -1).alias("last_doc"))
     .write.parquet(f"{out_dir}/index"))


def _part_starts(chunks: DataFrame) -> DataFrame:
    """Ids ahead of each written partition: a prefix sum over one row per partition."""
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(ahead), F.lit(0)).alias("before"))


def read_token_planes(spark: SparkSession, out_dir: str, with_ids: bool = False) -> DataFrame:
    """Per document, from the files: id, start on the global id axis, n_tokens, ids_crc32.

    The checksum covers the ids as little-endian 32-bit integers; `with_ids` adds the ids.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                kind, n_ids = row["kind"][0].as_py(), row["n_ids"][0].as_py()
                ids = unpack(row["planes"][0].as_py(), n_ids, kind)
                lengths = row["doc_lengths"].flatten().to_numpy()
                bounds = np.concatenate(([0], np.cumsum(lengths)))
                starts = bounds[:-1] + row["first"][0].as_py() + row["before"][0].as_py()
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                columns = [row["doc_ids"].flatten(), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int64))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    chunks = spark.read.parquet(f"{out_dir}/chunks")
    return chunks.join(F.broadcast(_part_starts(chunks)), "part").mapInArrow(read, schema)
