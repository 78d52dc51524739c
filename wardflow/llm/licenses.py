"""Detect license notices in text using conditional compression.

A block of text compresses much better with zstandard when a template it contains is used as the dictionary.
Blocks around anchor words are ranked by compression saving, and the top candidates are verified by word-level
alignment, which also distinguishes notices that differ only in a version or a term. Any match the alignment
can accept contains an anchor of its template and fits within the block around that anchor.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import product
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardflow.llm.license_templates import (
    ANCHOR_WORDS,
    NEGATIONS,
    QUALIFIERS,
    TEMPLATES,
)
from wardflow.llm.workers import map_text_batches

_RESULT_SCHEMA = """
    licenses array<string>,
    notices array<struct<
        license string, start int, end int, saved_bytes int, similarity double,
        missing array<string>, added array<string>
    >>
"""
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_CANONICAL_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_NOTICE_NEGATIONS = NEGATIONS - {"no"}
_COMPRESSION_LEVEL = 12

# zstandard never starts a match in the last bytes of a dictionary or block, and may store a short block either raw
# or entropy-coded. This padding avoids all three effects, so that savings come from matches alone.
_DICTIONARY_END = b"\1" * 8
_BLOCK_END = bytes(32) + bytes(range(128, 256))

# The (template position, block position) of each matched word.
_Pairs = list[tuple[int, int]]


@dataclass(frozen=True)
class LicenseRules:
    """Templates and thresholds for license detection.

    templates: the notice texts for each license. Each must contain one of the ``cues``.
    cues: words used as anchors wherever they occur in a template, in addition to those required for full recall.
    min_saving: minimum compression saving on a block, as a fraction of the template's saving on its own text.
    min_of_best: templates that reach this fraction of the best saving ratio at an anchor are aligned word by word.
    min_similarity: minimum value of 2 * matched words / (template words + notice words).
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    cues: Sequence[str] = ANCHOR_WORDS
    min_saving: float = 0.3
    min_of_best: float = 0.5
    min_similarity: float = 0.75

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"min_similarity must be above 0 and at most 1, not {self.min_similarity}"
            )
        cues = set(map(_normalize_word, self.cues))
        for name, texts in self.templates.items():
            if any(cues.isdisjoint(_words(text)) for text in texts):
                raise ValueError(f"a template of {name} holds none of the cue words")


class LicenseNotice(NamedTuple):
    """A detected notice with its span, compression saving and word-level differences from the template."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    missing: list[str]
    added: list[str]


def scan_licenses(
    docs: DataFrame, rules: LicenseRules | None = None, text_column: str = "text"
) -> DataFrame:
    """Scan each full text and add or replace ``licenses`` (sorted, distinct) and ``notices`` (in text order).

    A notice's ``start`` and ``end`` are zero-based character offsets. Matching ignores case, punctuation and
    line breaks. A match is rejected if it differs from the template in a number, a license name or a
    negation. When notices overlap, the one with the most matched words is kept, with ties broken by similarity
    and then license name. Null or empty text has no notices. Rows are scanned independently and none are dropped.
    """
    broadcast_scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(rules or LicenseRules())
    )
    names_type, notices_type = (
        to_arrow_type(column.dataType) for column in StructType.fromDDL(_RESULT_SCHEMA)
    )

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        notices_per_text = broadcast_scanner.value.scan_all(texts)
        names = [
            sorted({notice.license for notice in notices})
            for notices in notices_per_text
        ]
        return [pa.array(names, names_type), pa.array(notices_per_text, notices_type)]

    return map_text_batches(docs, text_column, _RESULT_SCHEMA, scan_batch)


class LicenseScanner:
    """Scans text for license notices. Compressors are built lazily, once per worker."""

    def __init__(self, rules: LicenseRules) -> None:
        self._rules = rules
        self._cues = set(map(_normalize_word, rules.cues))
        self._decisive = NEGATIONS | QUALIFIERS | set(_words(" ".join(rules.templates)))

    def scan_all(self, texts: pa.Array) -> list[list[LicenseNotice]]:
        has_anchor = pc.match_substring_regex(
            texts, self._anchor_pattern, ignore_case=True
        )
        return [
            self.scan(text) if text else []
            for text in pc.if_else(has_anchor, texts, None).to_pylist()
        ]

    def scan(self, text: str) -> list[LicenseNotice]:
        words = _words(text)
        anchors = self._templates_by_anchor
        anchor_positions = (pos for pos, word in enumerate(words) if word in anchors)
        matches = [
            notice
            for pos in anchor_positions
            for notice in self._confirmed_at(words, pos)
        ]
        matches.sort(
            key=lambda n: (
                n.start - n.end + len(n.added),
                -n.similarity,
                n.license,
                -n.saved_bytes,
            )
        )
        covered, selected = bytearray(len(words)), []
        for notice in matches:
            if not any(covered[notice.start : notice.end]):
                covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
                selected.append(notice)
        spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if selected else []
        )
        with_char_offsets = (
            n._replace(start=spans[n.start][0], end=spans[n.end - 1][1])
            for n in selected
        )
        return sorted(with_char_offsets, key=lambda notice: notice.start)

    def _confirmed_at(self, words: list[str], pos: int) -> Iterator[LicenseNotice]:
        """Yield verified notices that have a template anchor at ``pos``. Spans are word offsets."""
        candidates = []
        for template, anchor in self._templates_by_anchor[words[pos]]:
            start = max(0, pos - anchor - template.most_added)
            block = words[
                start : pos - anchor + len(template.words) + template.most_added
            ]
            saved_bytes = template.saving(" ".join(block))
            candidates.append(
                (
                    saved_bytes / template.own_saving,
                    saved_bytes,
                    template,
                    anchor,
                    start,
                    block,
                )
            )

        candidates.sort(key=lambda candidate: -candidate[0])
        for saving_ratio, saved_bytes, template, anchor, start, block in candidates:
            if saving_ratio < max(
                self._rules.min_saving, self._rules.min_of_best * candidates[0][0]
            ):
                break
            alignment = {
                i: start + j for i, j in template.aligned(block, anchor, pos - start)
            }
            if not alignment:
                continue
            match_start, match_end = (
                min(alignment.values()),
                max(alignment.values()) + 1,
            )
            missing = [
                word for i, word in enumerate(template.words) if i not in alignment
            ]
            added = [
                words[j]
                for j in range(match_start, match_end)
                if j not in alignment.values()
            ]
            if not _is_negated(words, match_start, 0 in alignment) and not any(
                map(self._is_decisive, added)
            ):
                similarity = template.similarity(
                    len(alignment), match_end - match_start
                )
                yield LicenseNotice(
                    template.license,
                    match_start,
                    match_end,
                    saved_bytes,
                    similarity,
                    missing,
                    added,
                )

    def _is_decisive(self, word: str) -> bool:
        return word in self._decisive or word[0].isdigit()

    @cached_property
    def _templates_by_anchor(self) -> dict[str, list[tuple["_Template", int]]]:
        by_anchor = defaultdict(list)
        baseline_compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        for name, texts in self._rules.templates.items():
            for text in texts:
                template = _Template(
                    name,
                    text,
                    baseline_compressor,
                    self._rules.min_similarity,
                    self._is_decisive,
                )
                anchors = template.anchors()
                for pos, word in enumerate(template.words):
                    if pos in anchors or word in self._cues:
                        by_anchor[word].append((template, pos))
        return by_anchor

    @cached_property
    def _anchor_pattern(self) -> str:
        """Prefilter regex matching any text with an anchor. Short anchors such as 'cc' do not match inside words."""
        anchors = self._templates_by_anchor
        spellings = [
            *anchors,
            *(
                alias
                for alias, canonical in _CANONICAL_SPELLINGS.items()
                if canonical in anchors
            ),
        ]
        if not all(word.isascii() and word.isalpha() for word in spellings):
            return ""
        return f"(?:^|[^a-z])(?:{'|'.join(spellings)})(?:$|[^a-z])"


class _Template:
    def __init__(
        self,
        name: str,
        text: str,
        baseline_compressor: zstandard.ZstdCompressor,
        min_similarity: float,
        is_required: Callable[[str], bool],
    ) -> None:
        self.license = name
        self.words = _words(text)
        self._min_similarity = min_similarity
        self.most_added = math.ceil(2 * len(self.words) * (1 / min_similarity - 1))
        self._required = {
            pos for pos, word in enumerate(self.words) if is_required(word)
        }
        content = " ".join(self.words)
        raw = f" {content} ".encode() + _DICTIONARY_END
        zdict = zstandard.ZstdCompressionDict(
            raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._plain = baseline_compressor
        self._primed = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data=zdict)
        self.own_saving = max(1, self.saving(content))

    def saving(self, block: str) -> int:
        """Return the bytes saved by compressing the block with this template as the dictionary."""
        data = f" {block} ".encode() + _BLOCK_END
        return len(self._plain.compress(data)) - len(self._primed.compress(data))

    def similarity(self, num_matched: int, length: int) -> float:
        return 2 * num_matched / (len(self.words) + length)

    def anchors(self) -> list[int]:
        """Return anchor positions such that every valid match includes one. Longer words are rarer, so preferred.

        A required word is always present, so one is enough. Otherwise, use one more than the maximum number missing.
        """
        positions = sorted(
            range(len(self.words)),
            key=lambda i: (self.words[i][0].isdigit(), -len(self.words[i])),
        )
        max_missing = sum(
            self.similarity(n, n) >= self._min_similarity
            for n in range(len(self.words))
        )
        return [pos for pos in positions if pos in self._required][:1] or positions[
            : max_missing + 1
        ]

    def aligned(self, block: list[str], anchor: int, pos: int) -> _Pairs:
        """Return the best alignment mapping ``anchor`` to ``pos``, or an empty list if none is similar enough.

        A matched word offsets two inserted words, so an incidental match further away does not extend the notice.
        """
        best, best_score = [], (-math.inf, 0)
        for left, right in product(
            self._chains(block, anchor, pos, -1), self._chains(block, anchor, pos, 1)
        ):
            num_matched = len(left) + len(right) - 1
            length = right[-1][1] - left[-1][1] + 1
            score = 2 * num_matched - (length - num_matched), num_matched
            if (
                score > best_score
                and self.similarity(num_matched, length) >= self._min_similarity
            ):
                best, best_score = left + right[1:], score
        return best

    def _chains(
        self, block: list[str], anchor: int, pos: int, step: int
    ) -> list[_Pairs]:
        """Return the longest match chain to each endpoint on one side of the anchor, covering all required words."""
        chains = [[(anchor, pos)]]
        for i in range(len(self.words))[anchor::step][1:]:
            extended = []
            for j in (j for j, word in enumerate(block) if word == self.words[i]):
                if prefixes := [
                    chain for chain in chains if (j - chain[-1][1]) * step > 0
                ]:
                    extended.append(
                        [
                            *max(
                                prefixes, key=lambda chain: (len(chain), chain[-1][1])
                            ),
                            (i, j),
                        ]
                    )
            chains = extended if i in self._required else chains + extended
        return chains


def _is_negated(words: list[str], start: int, first_word_matched: bool) -> bool:
    """Check for a negation just before the notice, or before a word substituted for the template's first word."""
    preceding = words[max(0, start - 2) : start]
    return (
        preceding[-1:] == ["not"]
        if first_word_matched
        else not _NOTICE_NEGATIONS.isdisjoint(preceding)
    )


def _words(text: str) -> list[str]:
    return list(map(_normalize_word, _WORD_PATTERN.findall(text)))


@lru_cache(2**16)
def _normalize_word(word: str) -> str:
    """Lowercase the word, strip a trailing ".0" from version numbers and apply the canonical spelling."""
    word = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(word, word)
