"""Detect license notices in documents, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so at least one must match exactly. An
Aho-Corasick automaton finds all seeds in a single pass, and fuzzy matching verifies only the text
around them. Documents are scanned within their partitions, with no shuffle.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.frames import select_id_and_text
from hazeline.llm.words import PUNCTUATION_TRANSLATION, split_batches, utf8_bytes


class Notice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    text: str
    max_edits: int = 0


# License names, which must match exactly.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Standard short notices for common licenses, allowing about one edit per twelve characters.
LICENSE_PHRASES = (
    Notice("mit", "under the MIT License", 2),
    Notice("mit", "Permission is hereby granted, free of charge, to any person", 4),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice("apache", "under the Apache License", 2),
    Notice("apache", "Apache License, Version 2.0", 2),
    Notice("apache", "SPDX-License-Identifier: Apache"),
    Notice("gpl", "GNU General Public License", 2),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice("lgpl", "GNU Lesser General Public License", 2),
    Notice("agpl", "GNU Affero General Public License", 2),
    Notice("bsd", "Redistribution and use in source and binary forms", 4),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice("mpl", "Mozilla Public License", 2),
    Notice("cc-by", "Creative Commons Attribution", 2),
    Notice("cc-by", "licensed under CC BY", 1),
    Notice("cc-by-nc", "Attribution-NonCommercial", 2),
    Notice("cc-by-nc", "licensed under CC BY-NC", 1),
    Notice("cc-by-sa", "Attribution-ShareAlike", 2),
    Notice("cc-by-sa", "licensed under CC BY-SA", 1),
    Notice("public-domain", "released into the public domain", 2),
    Notice("proprietary", "All rights reserved", 1),
)

_FINDING_TYPE = pa.struct(
    [
        ("notice", pa.int32()),
        ("label", pa.string()),
        ("edits", pa.int32()),
        ("score", pa.float64()),
    ]
    + [(name, pa.int64()) for name in ("word", "start", "end")]
)
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("notices", pa.list_(_FINDING_TYPE)),
    ]
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = LICENSE_NAMES + LICENSE_PHRASES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``notices``, ordered by position.

    Texts and notices are split on non-alphanumeric ASCII characters, with A-Z lowercased, so
    punctuation and line breaks do not count as edits. Each finding covers whole words and has the
    ``notice`` index, ``label``, minimum ``edits``, a ``score`` of one minus edits per character,
    the zero-based index of its first ``word``, and ``start`` and ``end`` (exclusive) in code
    points. Findings at the same position follow the order of ``notices``.

    Returns one row per input row, including duplicates and rows with a null ID. Null or empty text
    has no words, long texts are not truncated, and other columns are ignored.
    """
    if not notices or any(
        len(_normalize_text(n.text.encode())) - 2 <= 2 * n.max_edits for n in notices
    ):
        raise ValueError("need notices with more than two characters for each edit")

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _NoticeMatcher(notices)
        for batch in split_batches(batches):
            n_words, findings = zip(
                *map(matcher.scan, utf8_bytes(batch["text"])), strict=True
            )
            yield pa.record_batch(
                [batch["doc_id"], n_words, findings], schema=_RESULT_SCHEMA
            )

    return select_id_and_text(docs).mapInArrow(
        scan_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _normalize_text(text: bytes) -> str:
    """Return the normalized words joined by single spaces, with a leading and a trailing space."""
    return b" ".join(
        [b"", *text.translate(PUNCTUATION_TRANSLATION).split(), b""]
    ).decode(errors="replace")


def _word_offsets(text: str) -> np.ndarray:
    """Return the start and end offsets of each space-delimited word, one row per word."""
    is_word_char = np.frombuffer(text.encode("utf-32-le"), np.uint32) != ord(" ")
    return np.flatnonzero(np.diff(is_word_char, prepend=False, append=False)).reshape(
        -1, 2
    )


class _NoticeMatcher:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        self.wordings = [
            _normalize_text(notice.text.encode()).strip() for notice in notices
        ]
        # Compile one pattern per edit distance so that the first match has the fewest edits.
        self.patterns = [
            [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(notices, self.wordings, strict=True)
        ]
        locations_by_seed = defaultdict(list)
        for index, (notice, phrase) in enumerate(
            zip(notices, self.wordings, strict=True)
        ):
            split_points = (
                np.linspace(0, len(phrase), notice.max_edits + 2).astype(int).tolist()
            )
            for start, end in itertools.pairwise(split_points):
                locations_by_seed[phrase[start:end]].append((index, end - 1))
        self.seeds = ahocorasick.Automaton()
        for seed, locations in locations_by_seed.items():
            self.seeds.add_word(seed, locations)
        self.seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and license findings for one text."""
        normalized = _normalize_text(text)
        matches = sorted(self._matches(normalized))
        findings = []
        if matches:
            word_starts = _word_offsets(normalized)[:, 0].copy()
            original_offsets = _word_offsets(
                text.translate(PUNCTUATION_TRANSLATION).decode(errors="replace")
            )
            for start, index, end, edits in matches:
                first_word, last_word = (
                    np.searchsorted(word_starts, [start, end - 1], "right") - 1
                )
                label = self.notices[index].label
                score = 1 - edits / len(self.wordings[index])
                span = original_offsets[first_word, 0], original_offsets[last_word, 1]
                findings.append((index, label, edits, score, first_word, *span))
        return normalized.count(" ") - 1, findings

    def _matches(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, notice index, end, edits). Matches of the same notice never overlap."""
        candidates = {
            (seed_end - offset, index)
            for seed_end, locations in self.seeds.iter(normalized)
            for index, offset in locations
        }
        last_match_end = defaultdict(int)
        for start, index in sorted(candidates):
            if match := self._verify(normalized, index, start, last_match_end[index]):
                start, last_match_end[index], edits = match
                yield start, index, last_match_end[index], edits

    def _verify(
        self, normalized: str, index: int, start: int, min_start: int
    ) -> tuple[int, ...]:
        """Return (start, end, edits) of the best whole-word match near ``start``, or ``()``."""
        max_edits = self.notices[index].max_edits
        end = start + len(self.wordings[index])

        def find_nearby_spaces(offset: int) -> list[int]:
            search_range = range(
                max(offset - max_edits, min_start),
                min(offset + max_edits + 1, len(normalized)),
            )
            return [
                position for position in search_range if normalized[position] == " "
            ]

        candidate_spans = list(
            itertools.product(find_nearby_spaces(start - 1), find_nearby_spaces(end))
        )
        for pattern, (left, right) in itertools.product(
            self.patterns[index], candidate_spans
        ):
            if match := left < right and pattern.fullmatch(normalized, left + 1, right):
                return *match.span(), sum(match.fuzzy_counts)
        return ()
