"""Byte-level BPE encoding and decoding. Encoding uses dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: encoding the
pair's bytes alone yields the same two tokens. Each prefix of a word therefore has exactly one possible last token:
the suffix that is compatible with the last token before it. An Aho-Corasick automaton enumerates the suffixes that
are tokens, and the encoding is recovered by backtracking from the end of the word. Runtime is linear in word length.
"""

import math
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tagtide.llm.arrays import (
    Texts,
    to_list_array,
    sizes_to_offsets,
    slice_by_size,
    to_struct_array,
)
from tagtide.llm.pretokens import split_words
from tagtide.llm.tasks import SLICE_BYTES, prepare_workers, apply_text_kernel
from tagtide.llm.vocabulary import Vocabulary

WORD_CACHE_SIZE = 2**17
MAX_CACHED_WORD_BYTES = 64

_PAIR_CACHE_SIZE = 2**17
_UNMERGED = -1


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_column: str = "tokens",
    round_trip: bool = False,
) -> DataFrame:
    """Add a struct column with each text's token ``ids`` and, if ``round_trip`` is set, the ``decoded`` text.

    The ids match the tokenizers library: no tokens are added, and special token strings map to their ids. Null and
    empty texts produce no ids. Rows are encoded independently, so duplicates and empty inputs pass through. Only
    ``text`` is read, and any existing ``output_column`` is replaced.
    """
    codec_bc = docs.sparkSession.sparkContext.broadcast(BpeCodec(vocabulary))

    def encode(texts: Texts) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return (
            to_struct_array(ids=ids, decoded=codec_bc.value.decode(ids))
            if round_trip
            else to_struct_array(ids=ids)
        )

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return apply_text_kernel(docs, output_column, encode, schema)


def with_decoded_text(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "ids",
    output_column: str = "text",
) -> DataFrame:
    """Add a column with the text decoded from ``ids_column``, including special tokens.

    Null arrays are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    prepare_workers(df.sparkSession)
    codec_bc = df.sparkSession.sparkContext.broadcast(BpeCodec(vocabulary))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield codec_bc.value.decode(batch[row_slice])

    return df.withColumn(output_column, arrow_udf(decode, "string")(ids_column))


class BpeCodec:
    """BPE encoder and decoder. Only the vocabulary is pickled; each worker builds the lookup tables once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pieces = pa.array([*vocabulary.pieces, b""], pa.large_binary())
        self._sizes = [len(piece) for piece in vocabulary.pieces]
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._births = {
            token: (_UNMERGED, token, token)
            for token, size in enumerate(self._sizes)
            if size == 1
        }
        self._trace_births()

        self._suffixes = ahocorasick.Automaton()
        for token in self._births:
            self._suffixes.add_word(vocabulary.pieces[token].decode("latin-1"), token)
        self._suffixes.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._encode_common_word = lru_cache(WORD_CACHE_SIZE)(self._encode_word)

    def __reduce__(self):
        return BpeCodec, (self._vocabulary,)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text. Each distinct word is encoded once."""
        words = split_words(texts, self._vocabulary.specials)
        dict_encoded = texts.cut(words).dictionary_encode()
        encodings = [
            (
                self._encode_common_word(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else self._encode_word(word)
            )
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        packed = Texts.of(
            pa.array(encodings, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = np.frombuffer(packed.raw, np.int32)
        return to_list_array(ids, packed.bounds[words.bounds] // ids.itemsize)

    def offsets(self, ids: pa.ListArray) -> np.ndarray:
        """Return each token's byte offset in the concatenated source texts, followed by the final end offset."""
        return sizes_to_offsets(
            pc.binary_length(self._pieces).to_numpy()[ids.flatten().to_numpy()]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._sizes)
        tokens = ids.flatten().fill_null(unknown_id).to_numpy()
        pieces = Texts.of(
            self._pieces.take(
                np.where(tokens < 0, unknown_id, tokens.clip(max=unknown_id))
            )
        )
        bounds = pieces.bounds[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        spans = map(slice, bounds, bounds[1:])
        return pa.array(
            [pieces.raw[span].decode(errors="replace") for span in spans], pa.string()
        )

    def _encode_word(self, word: bytes) -> bytes:
        """Return the token ids of one word as packed 32-bit integers."""
        if word in self._vocabulary.specials:
            return array("i", [self._vocabulary.specials[word]]).tobytes()
        sizes = self._sizes
        is_compatible = self._compatible
        last_tokens, prefix_length = [], 0
        for end, token in self._suffixes.iter(word.decode("latin-1")):
            if end == prefix_length and (
                sizes[token] > end
                or is_compatible(last_tokens[end - sizes[token]], token)
            ):
                last_tokens.append(token)
                prefix_length += 1

        ids, end = array("i"), len(word)
        while end:
            ids.append(last_tokens[end - 1])
            end -= sizes[last_tokens[end - 1]]
        return ids[::-1].tobytes()

    def _trace_births(self) -> None:
        """Record the merge (rank, left, right) that produces each token, skipping tokens unreachable by BPE."""
        if len(self._births) != 256:
            raise ValueError("the vocabulary needs exactly one token for each byte")
        seen_tokens = set(self._births)
        for rank, (left, right, token) in enumerate(self._vocabulary.merges):
            if (
                left not in seen_tokens
                or right not in seen_tokens
                or token in seen_tokens
            ):
                raise ValueError("each merge must make a new token from earlier ones")
            seen_tokens.add(token)
            if (
                left in self._births
                and right in self._births
                and self._stay_apart(left, right, rank)
            ):
                self._births[token] = (rank, left, right)

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        The tokens' own merges are undone in reverse order. At each step, the two subtokens at the boundary must not
        have a merge that applies before the one that consumed either of them. BPE breaks rank ties leftmost first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._births[left]
            right_rank, right_inner, _ = self._births[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank != _UNMERGED:
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False
