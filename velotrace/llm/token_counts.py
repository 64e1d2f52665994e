"""Token counts of whole texts, without ever returning the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from velotrace.llm.arrow import schema_of, with_columns
from velotrace.llm.encoding import by_bytes, share_tokenizer, shared_encoder

COUNTED = schema_of("n_bytes long, n_tokens long, over_limit boolean")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with its UTF-8 bytes, its tokens, and whether they exceed ``limit``.

    Texts are encoded in batches of about equal size, and long ones piece by piece, cut
    where no token can span the cut; only lengths leave the function. Begin, end and padding
    tokens aren't added, and no text is truncated. A null or empty text has 0 bytes and 0
    tokens. Repeated rows each give their own row; columns not named in ``keep`` are left out.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer_file)
    picked = docs.select(*keep, docs[text].alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(name)
        for batch in batches:
            rows = []
            for texts in by_bytes(x.as_py() for x in batch.column("_text")):
                tokens = [len(ids) // 4 for ids in encoder.encode(texts)]
                rows += [(len(t.encode()), n, n > limit) for t, n in zip(texts, tokens, strict=True)]
            yield with_columns(batch.select(keep), COUNTED, rows)
        encoder.shrink()

    return picked.mapInArrow(count, StructType(picked.schema.fields[:-1] + COUNTED.fields))
