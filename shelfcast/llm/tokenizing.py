"""Batch text encoding with the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer's tokens never span from a word into the
whitespace or punctuation that follows it, each worker encodes a word once and caches its
token ids.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.arrays import lengths_to_offsets, distinct
from shelfcast.llm.tasks import as_list
from shelfcast.llm.words import binary_array

# Word cache capacity, at about 130 bytes per entry. On overflow, words outside the current batch
# are evicted; frequent words are quickly cached again.
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_CALL = 256

# Fall back to full-text encoding if encoding this probe word by word gives different ids.
_PROBE_TEXT = "It's one of the  best,\n\nisn't it?\n\tYes: 12 345.\r\n  Ça va, à l'été ! (x) 日本 語 end. "

# Word boundaries fall before a space or line feed, and before these marks if they follow a letter.
_SPACE, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _SPACE * (byte in b" \n") + _MARK * (byte in b".,;:!?") for byte in range(256)
)

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x130))))
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")

_encoder_cache: dict[str, Encoder] = {}


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to the executors, so its file only needs to exist on the driver.

    ``version`` combines the file stem with a SHA-256 prefix, so it changes with the content.
    """

    version: str
    vocabulary_size: int
    _definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SharedTokenizer:
        """Load a tokenizer JSON file. A bare file name is resolved against ``TOKENIZER_DIR``."""
        base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
        definition = Path(base_dir, path).read_text(encoding="utf-8")
        digest = hashlib.sha256(definition.encode()).hexdigest()[:8]
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            f"{Path(path).stem}@{digest}",
            vocab_size,
            spark.sparkContext.broadcast(definition),
        )

    def encoder(self) -> Encoder:
        """Return this worker process's encoder. Only the most recently used one is cached."""
        if self.version not in _encoder_cache:
            _encoder_cache.clear()
            # Avoid oversubscription: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _encoder_cache[self.version] = Encoder(
                Tokenizer.from_str(self._definition.value)
            )
        return _encoder_cache[self.version]


class Encoder:
    """Batch encoder that matches the ids of ``tokenizer.encode(text, add_special_tokens=False)``.

    Truncation and padding are disabled. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: dict[bytes, bytes] = {}
        self._spelling = _infer_char_mapping(tokenizer)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [" ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()]
        encodings_match = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )
        self.reuses_words = encodings_match and tokenizer.pre_tokenizer is not None

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        return self._by_word(texts) if self.reuses_words else self._by_text(texts)

    def _by_text(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        ids_per_text = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _by_word(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = distinct(np.concatenate((text_offsets, _word_ends(joined))))
        words = binary_array(joined, word_offsets).dictionary_encode()
        encoded_words = pa.array(
            self._ids_of(as_list(words.dictionary)), pa.large_binary()
        )
        _, byte_offsets, data = encoded_words.take(words.indices).buffers()
        token_offsets = (
            np.frombuffer(byte_offsets, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return np.frombuffer(data or b"", np.uint32, token_offsets[-1]), token_offsets

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids as packed 32-bit integers, encoding only cache misses."""
        packed_ids = list(map(self._remembered.get, words))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        if len(self._remembered) + len(miss_indices) > _REMEMBERED_WORDS:
            self._remembered = {
                word: ids for word, ids in zip(words, packed_ids) if ids is not None
            }
        encoded_words = self._encode_words(
            [words[i].decode(errors="replace") for i in miss_indices]
        )
        for i, ids in zip(miss_indices, encoded_words):
            packed_ids[i] = ids
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                self._remembered[words[i]] = ids
        return packed_ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, passing plain Latin words directly to the model, which is 3x faster."""
        tokenize = self._tokenizer.model.tokenize
        char_mapping = self._spelling
        packed_ids = [
            (
                array(
                    "I", [token.id for token in tokenize(word.translate(char_mapping))]
                ).tobytes()
                if char_mapping and _PLAIN_WORD.fullmatch(word)
                else None
            )
            for word in words
        ]
        fallback_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        for batch_start in range(0, len(fallback_indices), _WORDS_PER_CALL):
            batch_indices = fallback_indices[
                batch_start : batch_start + _WORDS_PER_CALL
            ]
            batch_words = [words[i] for i in batch_indices]
            encoding = self._tokenizer.encode(
                batch_words, is_pretokenized=True, add_special_tokens=False
            )
            data = array("I", encoding.ids).tobytes()
            offsets = (
                4
                * np.searchsorted(encoding.word_ids, np.arange(len(batch_indices) + 1))
            ).tolist()
            for i, start, end in zip(batch_indices, offsets, offsets[1:]):
                packed_ids[i] = data[start:end]
        return packed_ids


def _infer_char_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Infer a per-character mapping that reproduces plain-word preprocessing, if one exists."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return None
    mapping = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS}
    mapping[ord(" ")] = "".join(pre_tokenize(" a")).removesuffix(mapping[ord("a")])
    samples = (f" {_LATIN_LETTERS}", _LATIN_LETTERS[::-1])
    return (
        mapping
        if all(pre_tokenize(word) == [word.translate(mapping)] for word in samples)
        else None
    )


def _word_ends(text: bytes) -> np.ndarray:
    padded = np.frombuffer(b"   " + text, np.uint8)
    byte_classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
    candidates = np.flatnonzero(byte_classes != 0)
    prev1 = padded[2:][candidates]
    prev2 = padded[1:][candidates]
    prev3 = padded[candidates]
    # Never split a whitespace run. Non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3.
    after_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    after_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z"))
    return candidates[
        np.where(byte_classes[candidates] == _SPACE, ~after_space, after_letter)
    ]
