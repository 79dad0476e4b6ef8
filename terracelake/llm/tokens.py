"""Byte-level BPE tokenization with a pretrained vocabulary."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from terracelake.functions import ColumnOrName

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Maximum chunk length in characters, because the encoder cannot handle very long runs of one character class.
MAX_PART = 100_000


class Tokenizer:
    """A tokenizer loaded from a BPE ranks file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors need no local copy. The id after the highest rank is
    the end-of-text token, which no input text can produce.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        lines = (
            Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")
        encoding = tiktoken.Encoding(
            "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._encoding = spark.sparkContext.broadcast(encoding)

    def encode(self, text: str | None) -> np.ndarray:
        """Encode the full text and append the end-of-text token. Null is treated as empty."""
        chunks = [
            self._encoding.value.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _chunk_text(text or "")
        ]
        return np.concatenate(
            [*chunks, [self.end_of_text]], dtype=self.dtype, casting="unsafe"
        )

    def decode(self, ids: list[int]) -> str:
        """Decode token ids to text, skipping end-of-text tokens."""
        return self._encoding.value.decode(
            [token for token in ids if token != self.end_of_text]
        )

    def count(self, text: ColumnOrName) -> Column:
        """Return the token count of each text, including the end-of-text token."""

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(
                [len(self.encode(text.as_py())) for text in texts], pa.int64()
            )

        return arrow_udf(count_tokens, "bigint")(text)


def _chunk_text(text: str) -> Iterator[str]:
    """Split text into chunks of at most ``MAX_PART`` characters.

    Split between a word and the spaces after it, which leaves token ids unchanged. If a chunk has no such
    boundary, split at the length limit.
    """
    start = 0
    while len(text) - start > MAX_PART:
        chunk = text[start : start + MAX_PART]
        chunk = chunk.rpartition(" ")[0].rstrip() or chunk
        yield chunk
        start += len(chunk)
    if text:
        yield text[start:]
