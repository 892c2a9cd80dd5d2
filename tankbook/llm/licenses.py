"""Detect licenses and other terms of use in documents with prioritized regex rules.

Text is normalized and tokenized into words, so matching ignores case, punctuation, comment markers
and line breaks. A rule is evaluated only if one of its keywords appears in the text. Nested matches
are suppressed, such as "CC BY" within "CC BY-NC 4.0". Remaining overlaps are resolved in favor of
the earlier rule.

The scan runs within each input partition and requires no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists
from pyspark.sql.pandas.types import from_arrow_schema

from tankbook.llm.corpus import row_key, text_or_empty, exclude_keys
from tankbook.llm.license_rules import RULES, Rule
from tankbook.schemas import columns
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize

register_module_by_value(__name__)

# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map all other bytes to spaces.
_BYTE_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)

_DETECTION_TYPE = pa.struct(
    {
        "rule": pa.int32(),
        "label": pa.string(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "suppressed": pa.bool_(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "detections": pa.list_(_DETECTION_TYPE),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
    }
)


class Match(NamedTuple):
    """A rule index and the word span ``[start, end)`` that the rule matched."""

    rule: int
    start: int
    end: int


class LicenseScanner:
    """Scans one text at a time against ``rules``. Earlier rules take priority."""

    def __init__(self, rules: Sequence[Rule] = RULES):
        self._rules = rules
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gates = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gates[keyword.encode()].append(rule_id)
        self._keywords = frozenset(self._gates)

    def matches(self, words: list[bytes]) -> list[Match]:
        """Return all rule matches, sorted by position."""
        candidates = {
            i for word in self._keywords.intersection(words) for i in self._gates[word]
        }
        text = b" %b " % b" ".join(words) if candidates else b""
        spans = [
            (*match.span(), i)
            for i in candidates
            for match in self._patterns[i].finditer(text)
        ]
        if not spans:
            return []
        starts, ends, rule_ids = zip(*sorted(spans))
        space_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" "))
        return list(
            map(Match, rule_ids, *space_offsets.searchsorted([starts, ends]).tolist())
        )

    def findings(self, text: bytes) -> dict:
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        matches = self.matches(words)
        selected = resolve_overlapping_matches(matches)
        detections = []
        for match in matches:
            label = self._rules[match.rule].label
            kind = self._rules[match.rule].kind
            detections.append(
                (match.rule, label, kind, *match[1:], match not in selected)
            )
        matched_rules = [
            self._rules[i] for i in sorted({match.rule for match in selected})
        ]
        matched_rules = [rule for rule in matched_rules if rule.label]
        return {
            "n_words": len(words),
            "detections": detections,
            "labels": sorted({rule.label for rule in matched_rules}),
            "score": 1.0 - math.prod(1 - rule.confidence for rule in matched_rules),
        }


def resolve_overlapping_matches(matches: Sequence[Match]) -> set[Match]:
    """Drop nested matches, then greedily select non-overlapping matches in rule order."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rule)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end

    selected, covered_positions = set(), set()
    for match in sorted(outermost):
        if covered_positions.isdisjoint(range(match.start, match.end)):
            selected.add(match)
            covered_positions.update(range(match.start, match.end))
    return selected


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for each input row.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each detection has a
    ``rule``, ``label`` and ``kind``, zero-based ``start`` and exclusive ``end`` word offsets, and a
    ``suppressed`` flag. ``labels`` holds the sorted, distinct labels of unsuppressed detections.
    ``score`` combines their rules' confidences as independent evidence (noisy-OR), and is 0 if
    there are none.

    Null and empty texts have no words. Duplicate rows get identical results, extra columns are
    ignored, and empty input returns no rows. Each text is scanned in full, using about ten times
    its size in memory.
    """
    return _scan(docs, rules).select(
        col("key.id").alias("doc_id"), *_SCAN_RESULT_SCHEMA.names
    )


def drop_licensed(
    docs: DataFrame, label_pattern: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Drop rows with a label matching the unanchored regex ``label_pattern``; keep others as is."""
    excluded = _scan(docs, rules).where(
        exists("labels", lambda label: label.rlike(label_pattern))
    )
    return exclude_keys(
        docs, row_key(docs), materialize(excluded.select("key"), "barred")
    )


def _scan(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for batch in batches:
            results = [scanner.findings(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_pylist(results, _SCAN_RESULT_SCHEMA).add_column(
                0, "key", batch["key"]
            )

    texts = docs.select(
        row_key(docs).alias("key"), text_or_empty().cast("binary").alias("text")
    )
    schema = columns(texts.select("key").schema, from_arrow_schema(_SCAN_RESULT_SCHEMA))
    return texts.mapInArrow(scan_batches, schema)
