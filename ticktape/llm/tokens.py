"""Encoding and decoding whole corpora with a SentencePiece model."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ticktape.llm.common import documents
from ticktape.llm.piece_transducer import compiled

#: Ids gathered before a batch of rows is handed on.
_BATCH_IDS = 1 << 20


def default_model() -> str:
    """The byte-pair model with byte fallback in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """One row per document: doc_id, token_ids, n_tokens, and restored: does decoding give the text back?

    NULL and empty texts have no tokens and count as restored. The text is not
    restored where it holds U+2581, which decoding turns into a blank.
    """
    model = Path(model_path or default_model()).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = compiled(model)
        for batch in batches:
            at, ids, ends, restored = 0, [], [0], []
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py() or ""
                encoded = np.frombuffer(pieces.encode(text), "<i4")
                ids.append(encoded)
                ends.append(ends[-1] + len(encoded))
                restored.append(pieces.decode(encoded.tolist()) == text)
                if ends[-1] >= _BATCH_IDS or i + 1 == batch.num_rows:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0)[at:i + 1], lists, pa.array(np.diff(ends), pa.int64()), pa.array(restored)],
                        ["doc_id", "token_ids", "n_tokens", "restored"])
                    at, ids, ends, restored = i + 1, [], [0], []

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, n_tokens long, restored boolean")


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_documents(documents(spark, tables_dir))
