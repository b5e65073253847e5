"""Count the tokens of every document as a BPE tokenizer would, without building token objects."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakeledger.llm.merging import merger_for

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    Whole texts count, without begin, end or padding tokens; special strings
    inside a text count as one token each.  One row per input row: repeated rows
    stay, a null text counts as empty, a null ``doc_id`` stays null.  Other
    columns of ``docs`` are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = merger_for(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = merger.count_tokens(texts)
            sizes = np.fromiter((len(t.encode()) if t else 0 for t in texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(counted, SCHEMA)
