"""Load public subword vocabularies on the driver and broadcast them to the executors."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 << 20

# Pre-tokenization regex for byte-level BPE; rank files do not include it.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[str], list[int]]


def _load_tiktoken(content: bytes) -> Encoder:
    import regex
    import tiktoken

    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Split very long whitespace runs first: the pattern's lookahead overflows the regex stack.
    whitespace_run = regex.compile(r"(\s{65536})")

    def encode(text: str) -> list[int]:
        if len(text) < 1 << 18:
            return encoding.encode_ordinary(text)
        return [
            token
            for chunk in whitespace_run.split(text)
            for token in encoding.encode_ordinary(chunk)
        ]

    return encode


def _load_huggingface(content: bytes) -> Encoder:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Encoder:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_huggingface,
    ".model": _load_sentencepiece,
}


@dataclass(frozen=True)
class Tokenizer:
    """A serializable tokenizer for use in tasks. ``version`` includes the file's content hash."""

    version: str
    suffix: str
    content: Broadcast

    @cached_property
    def encode(self) -> Encoder:
        """A function that encodes text to token ids, treating special tokens as ordinary text."""
        return _LOADERS[self.suffix](self.content.value)

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.version, self.suffix, self.content)


def load_tokenizer(
    spark: SparkSession,
    filename: str = DEFAULT_VOCABULARY,
    directory: str | None = None,
) -> Tokenizer:
    """Load and broadcast a ``.tiktoken``, ``.json`` or ``.model`` vocabulary file.

    Only the driver needs access to the file. ``directory`` defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    path = Path(directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), filename)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path} is none of {', '.join(_LOADERS)}")
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    content = path.read_bytes()
    version = f"{path.stem}@{sha256(content).hexdigest()[:8]}"
    return Tokenizer(version, path.suffix, spark.sparkContext.broadcast(content))
