"""Tokenizer file loading and byte-level BPE vocabulary parsing."""

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 * 2**20

# Byte-level BPE maps printable bytes to their own code points, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, 256))
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a tokenizer file and check that it is small enough to broadcast.

    Defaults to ``byte_bpe_50k.json`` in the directory set by ``TOKENIZER_DIR``. Plain paths are read from the local
    filesystem, and URLs are read through Spark.
    """
    path = path or f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_FILE}"
    if "://" in path:
        file_df = spark.read.format("binaryFile").load(path)
        content = bytes(
            file_df.select(file_df["content"].substr(1, MAX_FILE_BYTES + 1)).first()[0]
        )
    else:
        with open(path, "rb") as file:
            content = file.read(MAX_FILE_BYTES + 1)
    if len(content) > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes")
    return content


def bytes_to_unicode(token: bytes) -> str:
    """Convert token bytes to their string representation in a byte-level BPE file."""
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def is_byte_level_bpe(config: dict) -> bool:
    """Check whether a ``tokenizers`` config is byte-level BPE with standard pre-tokenization and no extra options."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, _MODEL_OPTIONS))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: token bytes by id, special token ids and (left, right, result) merges by rank."""

    pieces: list[bytes]
    specials: dict[bytes, int]
    merges: list[tuple[int, int, int]]

    @classmethod
    def parse(cls, tokenizer: bytes) -> Self:
        """Parse the content of a ``tokenizers`` file, which must define a plain byte-level BPE tokenizer."""
        config = json.loads(tokenizer)
        if not is_byte_level_bpe(config):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        token_to_id = config["model"]["vocab"]
        specials = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        pieces = {token_id: piece for piece, token_id in specials.items()}
        for token, token_id in token_to_id.items():
            if token_id not in pieces:
                pieces[token_id] = token.translate(_CODE_POINT_TO_BYTE).encode(
                    "latin-1"
                )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        return cls(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            specials,
            merges,
        )

    def with_specials(self, tokens: Iterable[str]) -> "Vocabulary":
        """Return a copy with additional special tokens. New ones are assigned the next available ids."""
        new_pieces = [
            piece
            for piece in dict.fromkeys(map(str.encode, tokens))
            if piece not in self.specials
        ]
        new_specials = {
            piece: token_id
            for token_id, piece in enumerate(new_pieces, len(self.pieces))
        }
        return Vocabulary(
            self.pieces + new_pieces, self.specials | new_specials, self.merges
        )
