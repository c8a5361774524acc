"""Detect and redact credentials using known patterns and the entropy of candidate strings.

Scans use only column expressions, so they run in the JVM without a shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.spans import bind, match_spans, merge_spans, replace_spans


class SecretPattern(NamedTuple):
    """A regex rule that flags matches whose capture ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule for runs of characters from ``alphabet``.

    A run is flagged if any sliding ``window`` has at least ``min_bits`` of entropy per character.
    It must also match the ``telltale`` regex, which excludes runs from a narrower alphabet.
    """

    kind: str
    alphabet: str
    telltale: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Random strings average 3.5 (hex) and 4.0 (base64) bits of entropy at these window sizes, with a
# standard deviation of about 0.15.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, "[A-Fa-f]", 24, 3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        "[G-Zg-z]",
        20,
        3.7,
    ),
)

# Common high-entropy false positives: plain words; identifiers, paths and slugs; UUIDs;
# integrity digests; placeholders and alphabets.
ALLOW_LIST = (
    "^[^0-9a-z]*+[^0-9A-Z]*+$",
    "^(?:[A-Z]?[a-z]{2,}+|[0-9]++(?![A-Za-z])|[-_/+][a-z]?(?![a-z])|[-_/+])++$",
    "^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^sha(?:1|256|384|512)-",
    "(?i:example|placeholder|changeme|xxxxxxxx|abcdefgh|0123456789)",
)

# Sums of c * log2(c) use fixed-point integers to avoid accumulating floating-point error.
_FIXED_POINT_SCALE = 2**40


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Scan each row's ``text`` and return ``doc_id`` and ``secrets`` (see ``secret_spans``).

    Each input row produces one output row, including duplicates and rows with null ids. Null or
    empty texts have no secrets, long texts are scanned in full, and other columns are ignored.
    """
    findings = secret_spans(F.col("text"), patterns, char_classes, allow_list)
    return docs.select("doc_id", findings.alias("secrets"))


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of spans with ``kind``, ``start``, ``end`` and peak entropy in ``bits``.

    Offsets are in code points. Spans are sorted by start, then by rule order, and spans of
    different kinds may overlap. A pattern span covers the full match, has null ``bits`` and is
    always reported. A character class span covers the full run and is suppressed if the run
    contains an allow-list match.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    by_kind = [
        _find_pattern_matches(text, rule, order) for order, rule in enumerate(patterns)
    ] + [
        _find_high_entropy_spans(text, char_class, order, allow_list)
        for order, char_class in enumerate(char_classes, len(patterns))
    ]
    return F.transform(
        F.sort_array(F.concat(*by_kind)), lambda span: span.dropFields("order")
    )


def redact(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Merge the spans and replace each merged span with ``marker``. Null text stays null."""
    return bind(
        bind(spans, merge_spans), lambda merged: replace_spans(text, merged, marker)
    )


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy over a sliding window, in bits.

    The result is null if the value is shorter than the window. For character counts c, the entropy
    is log2(window) - sum(c * log2(c)) / window. Advancing the window by one character changes two
    counts, so only those two terms of the sum are updated.
    """
    terms = [
        round(_FIXED_POINT_SCALE * count * math.log2(count or 1))
        for count in range(window + 2)
    ]
    increments = F.lit([terms[count + 1] - terms[count] for count in range(window + 1)])

    def find_min_sum(symbols: Column) -> Column:
        def slide_window(state: Column, position: Column) -> Column:
            counts = state["counts"]
            entering = symbols[position]
            leaving = F.coalesce(F.get(symbols, position - window), F.lit(-1))
            decrement = F.when(leaving < 0, 0).otherwise(
                increments[counts[leaving] - 1]
            )
            delta = F.when(entering == leaving, 0).otherwise(
                increments[counts[entering]] - decrement
            )
            total = state["total"] + delta
            new_counts = F.transform(
                counts,
                lambda n, s: n
                + (s == entering).cast("int")
                - (s == leaving).cast("int"),
            )
            min_sum = F.when(position >= window - 1, F.least(state["least"], total))
            return F.struct(
                new_counts.alias("counts"), total.alias("total"), min_sum.alias("least")
            )

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
            F.lit(0).cast("long").alias("total"),
            F.lit(None).cast("long").alias("least"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    symbols = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return math.log2(window) - bind(symbols, find_min_sum) / (
        _FIXED_POINT_SCALE * window
    )


def _find_pattern_matches(text: Column, rule: SecretPattern, order: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(group) >= rule.min_length

    matches = F.filter(match_spans(text, rule.pattern), meets_min_length)
    return F.transform(
        matches, lambda match: _build_finding(match, order, rule.kind, F.lit(None))
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, order: int, allow_list: Sequence[str]
) -> Column:
    def is_candidate(run: Column) -> Column:
        is_allowed = (
            run["value"].rlike("|".join(allow_list)) if allow_list else F.lit(False)
        )
        return run["value"].rlike(char_class.telltale) & ~is_allowed

    def score_candidate(run: Column) -> Column:
        bits = peak_entropy(run["value"], char_class.alphabet, char_class.window)
        return _build_finding(run, order, char_class.kind, bits)

    runs = match_spans(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    findings = F.transform(F.filter(runs, is_candidate), score_candidate)
    return F.filter(findings, lambda finding: finding["bits"] >= char_class.min_bits)


def _build_finding(span: Column, order: int, kind: str, bits: Column) -> Column:
    return F.struct(
        span["start"].alias("start"),
        F.lit(order).alias("order"),
        span["end"].alias("end"),
        F.lit(kind).alias("kind"),
        bits.cast("double").alias("bits"),
    )
