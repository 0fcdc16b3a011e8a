"""Word-level tokenizer adapters. A word is a span of text whose boundaries no token crosses."""

import json
from functools import cached_property, lru_cache
from typing import NamedTuple, Protocol

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagtide.llm.arrays import Texts, run_start_mask, sizes_to_offsets
from tagtide.llm.bpe import MAX_CACHED_WORD_BYTES, WORD_CACHE_SIZE
from tagtide.llm.pretokens import LOOKAHEAD, split_words
from tagtide.llm.vocabulary import is_byte_level_bpe, bytes_to_unicode

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"


class EncodedWords(NamedTuple):
    """Each word's start offset in code points and preceding token count, plus the text's total token count."""

    offsets: np.ndarray
    tokens_before: np.ndarray
    n_tokens: int


class WordEncoder(Protocol):
    """An encoder that needs no left context at a word boundary and looks ahead at most ``reach`` characters."""

    reach: int

    def encode(self, texts: Texts) -> list[EncodedWords]:
        """Return the word offsets and token counts of each text."""


def load_word_encoder(tokenizer: bytes) -> WordEncoder:
    """Load an encoder from the contents of a Hugging Face ``.json`` file or a SentencePiece ``.model`` file."""
    if not tokenizer.startswith(b"{"):
        return SentencePieceEncoder(tokenizer)
    return (
        ByteLevelEncoder
        if is_byte_level_bpe(json.loads(tokenizer))
        else HuggingFaceEncoder
    )(tokenizer)


class HuggingFaceEncoder:
    """An encoder backed by a Hugging Face tokenizer, whose pre-tokenizer defines the word boundaries."""

    def __init__(self, tokenizer: bytes):
        self._content = tokenizer
        self._specials = {
            token["content"].encode() for token in json.loads(tokenizer)["added_tokens"]
        }
        self.reach = LOOKAHEAD + max(map(len, self._specials), default=0)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    def encode(self, texts: Texts) -> list[EncodedWords]:
        return [
            self._encode_one(text.decode()) for text in texts.to_arrow().to_pylist()
        ]

    def _encode_one(self, text: str) -> EncodedWords:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        first_token_indices = np.flatnonzero(
            run_start_mask(np.array(encoding.word_ids))
        )
        offsets = np.array([start for start, _ in encoding.offsets], np.int64)
        return EncodedWords(
            offsets[first_token_indices], first_token_indices, len(encoding)
        )


class ByteLevelEncoder(HuggingFaceEncoder):
    """A plain byte-level BPE encoder that pre-tokenizes a whole batch and tokenizes each distinct word once."""

    def encode(self, texts: Texts) -> list[EncodedWords]:
        words = split_words(texts, self._specials)
        dict_encoded = texts.cut(words).dictionary_encode()
        token_counts = [
            (
                self._count_common(word)
                if len(word) <= MAX_CACHED_WORD_BYTES
                else self._count(word)
            )
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        token_offsets = sizes_to_offsets(
            np.array(token_counts, np.int64)[dict_encoded.indices.to_numpy()]
        )
        byte_offsets = np.append(words.starts, len(texts.raw))
        char_offsets = byte_offsets - np.searchsorted(
            np.flatnonzero(~texts.begins_character()), byte_offsets
        )
        return [
            EncodedWords(
                char_offsets[start:end] - char_offsets[start],
                token_offsets[start:end] - token_offsets[start],
                int(token_offsets[end] - token_offsets[start]),
            )
            for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True)
        ]

    def _count(self, word: bytes) -> int:
        return (
            1
            if word in self._specials
            else len(self._tokenizer.model.tokenize(bytes_to_unicode(word)))
        )

    @cached_property
    def _count_common(self):
        return lru_cache(WORD_CACHE_SIZE)(self._count)


class SentencePieceEncoder:
    """A SentencePiece encoder. A word starts at a space after a non-space, unless a piece can span that boundary."""

    reach = LOOKAHEAD

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._has_words = not any(
            _SENTENCEPIECE_SPACE in piece.lstrip(_SENTENCEPIECE_SPACE)
            for piece in pieces
        )

    def encode(self, texts: Texts) -> list[EncodedWords]:
        return [
            self._encode_one(text.decode()) for text in texts.to_arrow().to_pylist()
        ]

    def _encode_one(self, text: str) -> EncodedWords:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        pieces = encoding["pieces"]
        first_token_indices = [
            index
            for index in range(1, len(pieces) if self._has_words else 0)
            if pieces[index].startswith(_SENTENCEPIECE_SPACE)
            and not pieces[index - 1].endswith(_SENTENCEPIECE_SPACE)
        ]
        offsets = [encoding["offsets"][index][0] for index in first_token_indices]
        return EncodedWords(
            np.array(offsets, np.int64),
            np.array(first_token_indices, np.int64),
            len(pieces),
        )
