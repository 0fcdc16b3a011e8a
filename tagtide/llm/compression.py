"""Dictionary compression of small corpus chunks before a shuffle.

The shuffle codec finds little redundancy across unrelated passages, and a chunk of a few hundred bytes is too small
to justify its own entropy tables. A dictionary shared by all tasks addresses both, so small chunks still halve in size.
"""

from collections.abc import Iterable, Sequence

import zstandard

DICTIONARY_BYTES = 2**18

_COMPRESSION_LEVEL = 3


def train_dictionary(passages: Sequence[str]) -> bytes:
    """Train a dictionary of at most :data:`DICTIONARY_BYTES`. Too little text yields a valid, empty dictionary."""
    samples = [passage.encode() for passage in passages]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def compress(chunks: Iterable[bytes], dictionary: bytes) -> list[bytes]:
    """Compress each chunk independently. Compression is lossless even if the data is a poor fit for the dictionary."""
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    )
    return list(map(compressor.compress, chunks))


def decompress(chunks: Iterable[bytes], dictionary: bytes) -> list[bytes]:
    """Decompress chunks produced by :func:`compress` with the same dictionary."""
    return list(
        map(
            zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress,
            chunks,
        )
    )
