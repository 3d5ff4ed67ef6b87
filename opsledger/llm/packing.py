"""Pack documents into fixed-length token sequences by concatenating and cutting.

All token ids form one long line, in the order in which the tasks read the documents. Its
positions come from two passes: each task numbers its own tokens and reports their total,
then a prefix sum over the totals gives every task its place. Cutting the line every
``window`` tokens leaves padding in the last sequence only, and a document that crosses a cut
gets one piece per sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed
from opsledger.llm.tokens import word_encoder


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of each text followed by ``end_id``.

    Returns (doc_id, ids, n_tokens, task, before): ids are little-endian integers of the
    encoder's width, ``before`` counts the task's tokens ahead of the document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [found + end for found in encoder.encode(batch.column("text"))]
            sizes = np.array([len(i) for i in ids], np.int64) // len(end)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(sizes), pa.array(np.full(len(ids), task, np.int32)), pa.array(starts)],
                names=["doc_id", "ids", "n_tokens", "task", "before"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, ids binary, n_tokens long, task int, before long"
    )


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Lay the token ids of (doc_id, text) rows into sequences of ``window`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before the piece),
    length, token_ids (little-endian unsigned 32-bit), doc_tokens (with the end id),
    sequence_id, offset (in the sequence). Each token lies in exactly one piece, and the
    pieces of a sequence follow each other without gaps. A null or empty text is a single
    end id, repeated rows are packed each time, other columns are ignored, and an empty table
    gives no pieces.
    """
    encoded = checkpointed(encode_documents(docs, tokenizer, end_id))
    totals = encoded.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    # One row per task, so neither the window nor the broadcast grows with the texts.
    places = totals.select(
        "task", (F.sum("total").over(Window.orderBy("task")) - F.col("total")).alias("task_start")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = word_encoder(tokenizer).dtype
        for batch in batches:
            starts = batch.column("position").to_numpy()
            sizes = batch.column("n_tokens").to_numpy()
            ends = starts + sizes
            pieces = (ends - 1) // window - starts // window + 1
            row = np.repeat(np.arange(len(starts)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = starts[row] // window + nth
            begin = np.maximum(starts[row], sequence * window)
            length = np.minimum(ends[row], (sequence + 1) * window) - begin
            ids = batch.column("ids").to_pylist()
            width = np.dtype(dtype).itemsize
            inner = begin - starts[row]
            data = [
                np.frombuffer(ids[r], dtype, n, at * width).astype("<u4").tobytes()
                for r, at, n in zip(row.tolist(), inner.tolist(), length.tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(inner),
                    pa.array(length),
                    pa.array(data, pa.binary()),
                    pa.array(sizes[row]),
                    pa.array(sequence),
                    pa.array(begin - sequence * window),
                ],
                names=["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    placed = encoded.join(F.broadcast(places), "task")
    return placed.select("doc_id", "ids", "n_tokens", (F.col("task_start") + F.col("before")).alias("position")).mapInArrow(
        cut,
        f"doc_id {id_type}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long",
    )
