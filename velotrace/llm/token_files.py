"""Token ids of a corpus as files: concatenated id arrays with Elias-Fano document boundaries.

A token folder holds blocks of documents in ascending ``doc_id`` order. A block has one
array of all its ids, in two bytes each where the vocabulary allows, and two Elias-Fano
sequences: where each document starts in the array, and the documents' own ids. No table
of 64-bit offsets is kept; a document's place is selected from the coded boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.llm import elias_fano
from velotrace.llm.arrow import schema_of, table_of
from velotrace.llm.elias_fano import EliasFano
from velotrace.llm.encoding import by_bytes, share_tokenizer, shared_encoder

#: ``part`` and ``block`` order the blocks; ``start`` counts the ids before a block within its part;
#: ``unnamed`` documents, those without a doc_id, come first in a block; ``first_id`` is taken off the rest.
BLOCKS = schema_of("part int, block int, start long, n_ids long, width int, unnamed int, first_id long, "
                            "doc_ids binary, bounds binary, ids binary")
DOCUMENTS = schema_of("doc_id long, start long, n_tokens long, ids binary")
_BLOCK_IDS = 1 << 20


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write a token folder at ``path``.

    A null or empty text is its end id alone. Documents without a ``doc_id`` come first,
    repeated ids stay side by side. An empty table gives an empty folder.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(name), TaskContext.get().partitionId()
        number = start = size = 0
        ids: list[bytes] = []
        named: list[int | None] = []

        def block() -> pa.RecordBatch:
            joined = np.frombuffer(b"".join(ids), "<u4")
            width = 2 if encoder.vocabulary <= 1 << 16 else 4
            bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
            known = np.array([x for x in named if x is not None], np.int64)
            first = int(known[0]) if len(known) else None
            coded = elias_fano.encode(known.view(np.uint64) - known[:1].view(np.uint64) if len(known) else known)
            return table_of(BLOCKS, [(part, number, start, len(joined), width, len(named) - len(known), first, coded,
                                      elias_fano.encode(bounds), joined.astype(f"<u{width}").tobytes())])

        for batch in batches:
            keys = iter(batch.column("doc_id").to_pylist())
            for texts in by_bytes(x.as_py() for x in batch.column("_text")):
                for found in encoder.encode(texts):
                    ids.append(found + end)
                    named.append(next(keys))
                    size += len(ids[-1]) // 4
                    if size >= _BLOCK_IDS:
                        yield block()
                        number, start, size = number + 1, start + size, 0
                        ids.clear()
                        named.clear()
        if ids:
            yield block()

    (docs.select(F.col("doc_id").cast("long"), docs[text].alias("_text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token folder.

    ``start`` counts the ids of all documents before it in the whole folder; ``ids`` are
    little-endian unsigned 32-bit numbers, the end id included.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # a row per written file
    before = dict(zip((r.part for r in sizes), np.cumsum([0, *(r.n for r in sizes)]).tolist(), strict=False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bounds = EliasFano(row["bounds"]).values().astype(np.int64)
                coded = EliasFano(row["doc_ids"]).values()
                keys = (coded + np.array([row["first_id"] or 0], np.int64).view(np.uint64)).view(np.int64)
                keys = [None] * row["unnamed"] + keys.tolist()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                start = before[row["part"]] + row["start"]
                yield table_of(DOCUMENTS, [(k, start + int(a), int(b - a), ids[a:b].tobytes())
                                           for k, a, b in zip(keys, bounds[:-1], bounds[1:], strict=True)])

    return blocks.mapInArrow(documents, DOCUMENTS)
