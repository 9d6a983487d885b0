"""Byte-pair encoding and decoding of a corpus, without a shuffle.

The tokenizer file is read on the driver, and each Python worker deserializes it once.
"""

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.columns import text_bytes
from hitmill.llm.texts import CHUNK_BYTES, Batches, TextBatch, chunk_slices
from hitmill.llm.tokenizer import Decoder, Encoder


class WorkerCachedEncoder:
    """An encoder whose word cache is reused across all tasks of a Python worker."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        pickled_encoder = cloudpickle.dumps(Encoder(tokenizer_path))
        # Each worker loads its own copy of a broadcast value once and releases it after the job.
        self._per_worker = spark.sparkContext.broadcast({"packed": pickled_encoder})

    def encoded_portions(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a task's rows in size-bounded chunks, replacing ``data`` with token ``ids``."""
        worker_state = self._per_worker.value
        if "encode" not in worker_state:
            worker_state["encode"] = cloudpickle.loads(
                worker_state["packed"]
            ).with_memory()
        for batch in batches:
            for row_slice in chunk_slices(batch["data"], 2 * CHUNK_BYTES):
                ids = worker_state["encode"](TextBatch.of(batch["data"][row_slice]))
                # Workers are reused, so memory retained by Arrow's pool would affect later jobs.
                pa.default_memory_pool().release_unused()
                yield batch[row_slice].drop_columns("data").append_column("ids", ids)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens.

    With ``decode``, the same pass also adds ``decoded``, the text as a model would see it. A null
    text is treated as empty and yields no tokens. Rows are encoded independently, so ``doc_id``
    may be null or duplicated.
    """
    decoder = Decoder(tokenizer_path) if decode else None
    encoded = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("data")
    ).mapInArrow(
        functools.partial(
            _encode_batches,
            WorkerCachedEncoder(docs.sparkSession, tokenizer_path),
            decoder,
        ),
        "doc_id long, ids array<int>" + (", decoded binary" if decode else ""),
    )
    return (
        encoded.withColumn("decoded", _decode_utf8(F.col("decoded")))
        if decode
        else encoded
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text of the token ``ids``.

    Null lists are treated as empty, and null or unknown ids are skipped. Invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    decoder = Decoder(tokenizer_path)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids)

    return encoded.withColumn("decoded", _decode_utf8(decode("ids")))


def _encode_batches(
    encoder: WorkerCachedEncoder, decoder: Decoder | None, batches: Batches
) -> Batches:
    for batch in encoder.encoded_portions(batches):
        yield (
            batch.append_column("decoded", decoder.decode(batch["ids"]))
            if decoder
            else batch
        )


def _decode_utf8(data: Column) -> Column:
    return F.make_valid_utf8(data.cast("string"))
