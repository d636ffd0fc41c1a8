"""Broadcast and load tokenizer files: ``.json`` for the ``tokenizers`` library, ``.model`` for SentencePiece."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from fitloom.llm.encoder import Encoder
from fitloom.llm.piece_encoder import SentencePieceEncoder
from fitloom.runtime import ship_package
from fitloom.sizing import MAX_BROADCAST_BYTES

AnyEncoder = Encoder | SentencePieceEncoder


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file from the driver so that executors do not need a local copy."""
    file = Path(path)
    if file.suffix not in (".json", ".model"):
        raise ValueError(
            f"{path} is neither a .json tokenizer nor a SentencePiece .model."
        )
    if file.stat().st_size > MAX_BROADCAST_BYTES:
        raise ValueError(f"{path} is larger than {MAX_BROADCAST_BYTES:,} bytes.")
    ship_package(spark)
    return spark.sparkContext.broadcast((file.suffix, file.read_bytes()))


@lru_cache(maxsize=1)
def load_encoder(suffix: str, content: bytes) -> AnyEncoder:
    """Load the encoder, cached per worker process for reuse across tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return (
        SentencePieceEncoder(content)
        if suffix == ".model"
        else Encoder(content.decode())
    )
