"""Token ids of a corpus in compressed files, in order of the documents' ids.

The files are a Parquet table. Each row is a segment: consecutive documents, how
many ids each has, and all their ids as range-coded blocks. ``part`` and
``segment`` give the order, so any document's place in the whole stream follows
from the segments' sizes without decoding the ids before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.llm.batches import map_batches
from dockflow.llm.hashing import CHUNK_BYTES, pieces, text_bytes
from dockflow.llm.piece_memory import PieceMemory
from dockflow.llm.range_coder import decode, encode

#: Ids in a segment, which a task holds in memory at once.
SEGMENT_IDS = 2_000_000
#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 600_000


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
    segment_ids: int = SEGMENT_IDS,
) -> None:
    """Encode every text, add ``end_id`` to each, and write them to the new ``folder``.

    ``tokenizer_path`` is a file of the tokenizers library whose tokens never
    contain white space; the driver reads it. Strings of special tokens in a text
    are ordinary text. Null texts count as empty. Documents go in ascending order
    of their ids, null first; rows with equal ids keep an order by their texts. A
    segment ends once it has ``segment_ids`` ids.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("segment", T.IntegerType()),
        T.StructField("ids", T.ArrayType(texts.schema["id"].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("n_tokens", T.LongType()),
        T.StructField("tokens", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _words(tokenizer)
        part, segment, ids, sizes, tokens = TaskContext.get().partitionId(), 0, [], [], []

        def row() -> pa.RecordBatch:
            whole = np.concatenate(tokens)
            values = [[part], [segment], [pa.concat_arrays(ids)], [np.concatenate(sizes)], [len(whole)], [encode(whole)]]
            kinds = [pa.int32(), pa.int32(), pa.list_(ids[0].type), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=schema.names)

        for batch in batches:
            for i, j in pieces(text_bytes(batch.column(1))[1], min(CHUNK_BYTES, segment_ids)):
                found, bounds = memory.encode(batch.column(1).slice(i, j - i).to_pylist())
                ids.append(batch.column(0).slice(i, j - i))
                sizes.append(np.diff(bounds) + 1)
                tokens.append(np.insert(found, bounds[1:], end_id))
                if sum(map(len, tokens)) >= segment_ids:
                    yield row()
                    segment, ids, sizes, tokens = segment + 1, [], [], []
        if ids:
            yield row()

    in_order = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    map_batches(in_order, run, schema).write.parquet(folder)


@lru_cache(1)
def _words(tokenizer: str) -> PieceMemory:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True

    def encode_new(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in library.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter((i for x in found for i in x), np.int64, sizes.sum()), sizes

    return PieceMemory(lambda text: text.replace("\n", " ").split(" "), encode_new, REMEMBERED)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """All documents of ``folder``: id, ``start`` and ``tokens``.

    ``start`` counts the ids of all documents before; ``tokens`` are the ids as
    little-endian unsigned 32-bit integers. A damaged block raises.
    """
    segments = spark.read.parquet(folder)
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("n_part"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("n_part").over(before(Window.orderBy("part"))), F.lit(0)).alias("start_part"))
    within = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("segment"))), F.lit(0))
    starts = segments.select("part", "segment", "n_tokens").withColumn("within", within).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("start_part") + F.col("within")).alias("first"))
    schema = T.StructType([
        T.StructField(id_col, segments.schema["ids"].dataType.elementType),
        T.StructField("start", T.LongType()), T.StructField("tokens", T.BinaryType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, counts, first, data = (c[k] for c in batch.columns)
                tokens = decode(data.as_py()).astype("<u4")
                bounds = np.concatenate([[0], np.cumsum(np.asarray(counts.values))])
                for i, j in pieces(bounds * 4):
                    cuts = (bounds[i : j + 1] - bounds[i]) * 4
                    part = pa.py_buffer(tokens[bounds[i] : bounds[j]])
                    yield pa.RecordBatch.from_arrays([
                        ids.values.slice(i, j - i), pa.array(first.as_py() + bounds[i:j], pa.int64()),
                        pa.Array.from_buffers(pa.binary(), j - i, [None, pa.py_buffer(cuts.astype(np.int32)), part]),
                    ], names=schema.names)

    return segments.join(starts, ["part", "segment"]).select("ids", "sizes", "first", "tokens").mapInArrow(run, schema)
