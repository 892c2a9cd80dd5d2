"""The toxicity classifier: what it sees of a text, how it is fitted, and how it scores.

Each word enters ``gru`` with character inputs (the mean embedding of its trigrams) and word inputs
(its own embedding, and how strongly it and its stem point to toxic texts in the training sample).
A text is read in overlapping windows, and is as toxic as its worst one. Labels are for whole texts,
so training follows the window that currently scores highest.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tankbook.llm import gru
from tankbook.llm.batches import (
    to_binary_array,
    indices_within_runs,
    lengths_to_offsets,
    to_bytes_and_offsets,
)
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

WINDOW, STRIDE = 64, 48

_HIDDEN, _WORD_WIDTH, _TRIGRAM_WIDTH = 8, 2, 4
_TRIGRAM_BITS = 14
_STEM_LENGTH = 5
_MIN_COUNT = 2
_WINDOW_BATCH_SIZE = 512
_TEXTS_PER_STEP = 32
_RATE, _EMBEDDING_RATE = 0.03, 0.1

_ASCII_NORMALIZATION_TABLE = bytes(
    code if code > 127 else ord(chr(code).lower() if chr(code).isalnum() else " ")
    for code in range(256)
)


class TokenizedTexts(NamedTuple):
    """Texts as indices into their ``distinct`` words, and the offsets at which texts meet."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lower-case words without punctuation. A text that has none gets one empty word."""
    data, offsets = to_bytes_and_offsets(texts)
    plain = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    plain = to_binary_array(plain, offsets).view(pa.string())
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))
    written = split.flatten().dictionary_encode()
    distinct = pc.utf8_lower(written.dictionary)
    marked = pc.invert(pc.utf8_is_alnum(distinct))
    bare = pc.replace_substring_regex(distinct.filter(marked), r"[\p{P}\p{Z}\p{C}]", "")
    merged = pc.replace_with_mask(distinct, marked, bare).dictionary_encode()
    indices = merged.indices.to_numpy()[written.indices.to_numpy()]
    return TokenizedTexts(merged.dictionary, indices, split.offsets.to_numpy())


def compute_windows(
    begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts between these word offsets: windows per text, and each window's start and end.

    The windows cover every word. The last one ends with its text, so only short texts are padded.
    """
    last = np.maximum(ends - begins - WINDOW, 0)
    counts = 1 + -(-last // STRIDE)
    starts = np.minimum(indices_within_runs(counts) * STRIDE, np.repeat(last, counts))
    starts += np.repeat(begins, counts)
    return counts, starts, np.minimum(starts + WINDOW, np.repeat(ends, counts))


class Evidence(NamedTuple):
    """How often each term occurs in clean and in toxic texts. The last column is for unknown ones.

    A word counts once per text, so repeating it proves nothing. A stem counts once for each of a
    text's different words that has it, so a family of words is learnt from a few texts.
    """

    terms: pa.Array
    counts: np.ndarray

    @classmethod
    def gather(
        cls, terms: pa.Array, words: TokenizedTexts, labels: np.ndarray
    ) -> "Evidence":
        terms = terms.dictionary_encode()
        term_of = terms.indices.to_numpy()
        counts = np.zeros((2, len(terms.dictionary)), np.int32)
        for label, text in zip(labels, np.split(words.indices, words.offsets[1:-1])):
            np.add.at(counts[label], term_of[np.unique(text)], np.int32(1))
        common = np.flatnonzero(counts.sum(axis=0) >= _MIN_COUNT)
        return cls(
            terms.dictionary.take(common), np.pad(counts[:, common], ((0, 0), (0, 1)))
        )

    def find(self, terms: pa.Array) -> np.ndarray:
        return pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()

    def strength(self, rows: np.ndarray, own: np.ndarray | int = 0) -> np.ndarray:
        """By how much these terms raise the log odds, at the low end of a wide Wilson interval.

        The counts in ``own`` are left out, so that a training text can't vouch for itself.
        """
        clean, toxic = np.maximum(self.counts[:, rows] - own, 0.0)
        seen, z = np.maximum(clean + toxic, 1), 2.5
        low = (toxic + z * z / 2 - z * np.sqrt(clean * toxic / seen + z * z / 4)) / (
            seen + z * z
        )
        usual = (self.counts[1].sum() + 1) / (self.counts[0].sum() + 1)
        return np.log(np.maximum(low / (1 - low) / usual, 1)).astype(np.float32)


@dataclass
class ToxicityModel:
    words: Evidence
    stems: Evidence
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray
    network: gru.Weights

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, steps: int, seed: int
    ) -> "ToxicityModel":
        """Fit to texts labelled 0 or 1. Without both labels, every text gets the same score."""
        random = np.random.default_rng(seed)
        words = split_words(texts)
        vocabulary = Evidence.gather(words.distinct, words, labels)
        model = cls(
            vocabulary,
            Evidence.gather(_stem_words(words.distinct), words, labels),
            np.zeros((len(vocabulary.terms) + 1, _WORD_WIDTH), np.float32),
            np.zeros((1 << _TRIGRAM_BITS, _TRIGRAM_WIDTH), np.float32),
            gru.init_weights(_WORD_WIDTH + _TRIGRAM_WIDTH + 2, _HIDDEN, random),
        )
        if 0 < labels.sum() < len(labels):
            model._train(words, labels, steps, random)
        else:
            model.network["heads"][:] = 0
            model.network["intercept"][:] = np.log(
                (labels.sum() + 1) / ((labels == 0).sum() + 2)
            )
        return model

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text, the probability of its most toxic window."""
        words = split_words(texts)
        rows = self.words.find(words.distinct)
        stems = self.stems.find(_stem_words(words.distinct))
        strengths = [self.words.strength(rows), self.stems.strength(stems)]
        vectors = np.column_stack(
            [self._embed(rows, *_hash_trigrams(words.distinct)), *strengths]
        )
        counts, starts, ends = compute_windows(words.offsets[:-1], words.offsets[1:])
        logits = self._logits(vectors, words.indices, starts, ends)
        return gru.sigmoid(
            np.maximum.reduceat(logits, lengths_to_offsets(counts)[:-1]).astype(float)
        )

    def _embed(
        self, rows: np.ndarray, trigrams: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        sums = [
            np.add.reduceat(axis[trigrams], offsets[:-1])
            for axis in self.trigram_vectors.T
        ]
        means = np.column_stack(sums) / np.diff(offsets).astype(np.float32)[:, None]
        return np.column_stack([self.word_vectors[rows], means])

    def _logits(
        self,
        vectors: np.ndarray,
        indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        logits = []
        for at in range(0, len(starts), _WINDOW_BATCH_SIZE):
            some = slice(at, at + _WINDOW_BATCH_SIZE)
            _, inputs, present = _build_window_inputs(
                vectors, indices, starts[some], ends[some]
            )
            logits.append(gru.forward(self.network, inputs, present).logits)
        return np.concatenate(logits)

    def _train(
        self,
        words: TokenizedTexts,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
    ) -> None:
        rows = self.words.find(words.distinct)
        stems = self.stems.find(_stem_words(words.distinct))
        by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
        optimiser = gru.Adam(self.network)
        for step in range(steps):
            texts = np.concatenate(
                [random.choice(n, _TEXTS_PER_STEP // 2) for n in by_label]
            )
            lengths = np.diff(words.offsets)[texts]
            used = words.indices[
                np.repeat(words.offsets[texts], lengths) + indices_within_runs(lengths)
            ]
            # Each text sees the evidence without its own part, so it gets its own input vectors.
            owners = np.repeat(texts, lengths)
            used, indices = np.unique(owners * len(rows) + used, return_inverse=True)
            owners, used = np.divmod(used, len(rows))
            own = labels[owners] == [[0], [1]]
            trigrams, offsets = _hash_trigrams(words.distinct.take(used))
            vectors = [
                self._embed(rows[used], trigrams, offsets),
                self.words.strength(rows[used], own),
                self.stems.strength(
                    stems[used], own * _count_occurrences(owners << 32 | stems[used])
                ),
            ]
            gradients, d_vectors = self._gradients(
                np.column_stack(vectors),
                indices,
                lengths_to_offsets(lengths),
                labels[texts],
            )

            slowing = min(1, 2 * (1 - step / steps))
            optimiser.step(gradients, _RATE * slowing)
            d_words, d_means, _ = np.split(
                _EMBEDDING_RATE * slowing * d_vectors, [_WORD_WIDTH, -2], axis=1
            )
            sizes = np.diff(offsets)
            d_trigrams = np.repeat(d_means / sizes[:, None], sizes, axis=0)
            np.subtract.at(self.word_vectors, rows[used], d_words)
            for values, change in zip(self.trigram_vectors.T, d_trigrams.T):
                values -= np.bincount(trigrams, change, len(values))

    def _gradients(
        self,
        vectors: np.ndarray,
        indices: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[gru.Weights, np.ndarray]:
        """The gradients of the cross-entropy of each text's highest window."""
        counts, starts, ends = compute_windows(offsets[:-1], offsets[1:])
        logits = self._logits(vectors, indices, starts, ends)
        by_text = np.lexsort((-logits, np.repeat(np.arange(len(counts)), counts)))
        highest = by_text[lengths_to_offsets(counts)[:-1]]

        read, inputs, present = _build_window_inputs(
            vectors, indices, starts[highest], ends[highest]
        )
        done = gru.forward(self.network, inputs, present, keep=True)
        errors = ((gru.sigmoid(done.logits) - labels) / len(labels)).astype(np.float32)
        gradients, d_inputs = gru.backward(self.network, done, errors)
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, read[present], d_inputs.mT[present])
        return gradients, d_vectors


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal it."""
    _, indices, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[indices]


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH)


def _hash_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of words with their ends marked, and where the words meet."""
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise("<", words, ">>", "")
    )
    data = data.astype(np.uint32)
    hashes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    across = np.concatenate([offsets[1:-1] - 2, offsets[1:-1] - 1])
    buckets = np.delete(hashes >> (32 - _TRIGRAM_BITS), across).astype(np.intp)
    return buckets, offsets - 2 * np.arange(len(offsets))


def _build_window_inputs(
    vectors: np.ndarray, indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per step and window: the word, its vector (zero in padding), and whether it is there."""
    places = starts + np.arange(WINDOW)[:, None]
    read = indices.take(places, mode="clip")
    present = places < ends
    inputs = vectors.take(read, axis=0)
    inputs[~present] = 0
    return read, np.ascontiguousarray(inputs.mT), present
