"""Encode texts as token ids with a ``tokenizers`` file, caching the ids of each distinct word."""

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tankbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

BATCH_BYTES = 2 << 20

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_LENGTH = 48
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]+")

# Tokenizer pipeline steps whose output for a word doesn't depend on its position in the text.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition broadcast to the executors. ``version`` includes its content hash."""

    version: str
    size: int
    wordwise: bool
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        definition = Path(path).read_text(encoding="utf-8")
        digest = hashlib.sha256(definition.encode()).hexdigest()[:8]
        return cls(
            f"{Path(path).stem}@{digest}",
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1,
            _supports_word_splitting(json.loads(definition)),
            spark.sparkContext.broadcast(definition),
        )


class Encoder:
    """Encodes full texts to the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer supports it, texts are split around Latin-letter words and each chunk's ids are
    cached, which is several times faster. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(tokenizer_file.definition.value)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = self._letter_spellings() if tokenizer_file.wordwise else None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts, and the offsets of the text boundaries."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._spelling
            else np.unique(offsets)
        )
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        if len(self._known) > _MAX_CACHED_CHUNKS:
            self._known.clear()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded_chunks = [
            self._known.get(chunk) or self._encode_chunk(chunk)
            for chunk in distinct_chunks
        ]

        id_table = np.frombuffer(b"".join(encoded_chunks), np.uint32)
        lengths = (
            np.fromiter(map(len, encoded_chunks), np.int64, len(encoded_chunks))
            // id_table.itemsize
        )
        ids, chunk_offsets = to_bytes_and_offsets(
            to_binary_array(id_table, lengths_to_offsets(lengths)).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            chunk_offsets[boundaries.searchsorted(offsets)] // id_table.itemsize,
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if self._spelling and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self._known[chunk] = packed
        return packed

    def _letter_spellings(self) -> dict[int, str]:
        """Map each letter, and a word's leading space, to its normalized and pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return pre_tokenizer.pre_tokenize_str(normalized)[0][0]

        letters = re.findall(f"[{_LATIN_LETTERS}]", "".join(map(chr, range(256))))
        return {ord(letter): preprocess(letter) for letter in letters} | {
            ord(" "): preprocess(" a")[:-1]
        }


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into chunks.

    Splits fall at text boundaries, before a word's leading space, and after that word if the next
    byte is ASCII.
    """
    is_letter = np.zeros(len(data) + 2, bool)
    is_letter[:-2] = (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    # The two-byte characters from À to ÿ are letters, except for × and ÷.
    accented = np.flatnonzero(data[:-1] == 0xC3)
    accented = accented[~np.isin(data[accented + 1], (0x97, 0xB7))]
    is_letter[accented] = is_letter[accented + 1] = True
    is_letter[offsets] = False

    edges = np.flatnonzero(is_letter[1:] != is_letter[:-1])
    before_word = edges[0::2]
    last_letter = edges[1::2]
    has_leading_space = data[before_word] == ord(" ")
    after_word = last_letter[has_leading_space] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[before_word[has_leading_space]] = True
    is_boundary[after_word[data.take(after_word, mode="clip") < 0x80]] = True
    return np.flatnonzero(is_boundary)


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether splitting a text at ``_find_word_boundaries`` is known to preserve its ids."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    *split_steps, last_step = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )
