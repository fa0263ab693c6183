"""Finding credentials in texts, with built-in functions only and without a shuffle.

Fixed rules find the well-known forms. Keys of other forms give themselves away by looking random:
a window slides over every long run of one character class, and the run is reported if the Shannon
entropy of any window reaches that class's bound. An allow-list suppresses harmless runs, and takes
the harmless parts out of others before they are measured.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    call_function,
    col,
    concat,
    element_at,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from samefolk.llm.spans import (
    Rule,
    find_all_matches,
    as_finding,
    let,
    mask_spans,
    merge_findings,
)

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT,
        check=lambda match: length(regexp_extract(match, _ASSIGNMENT, 2)) >= 6,
        hint="[:=]",
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Patterns of runs, or parts of runs, that are no secrets: numbers, words, names made of words,
# UUIDs, placeholders from documentation, and recited alphabets.
ALLOW_LIST = (
    r"^[0-9_/=+-]++$",
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)?+(?:[_/=+-]++|$))++$",
    r"^[a-z]*+(?:[A-Z]{1,5}+[a-z]{2,}+)++[0-9]{0,4}+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|redacted|your[_-]|x{6}",
    r"(?i)abcdefgh|01234567|12345678",
)
_PART = "[^_/+-]++[_/+-]*+"
# A long run is measured in overlapping stretches, so that few of its characters are held singly.
_STRETCH_CHARS = 4096


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``alphabet`` look random if any ``window`` characters have ``min_bits`` each."""

    alphabet: str
    window: int
    min_bits: float


# Hexadecimal, base32 and base64 with its URL-safe variant.
CLASSES = (
    CharacterClass(string.hexdigits, 20, 3.0),
    CharacterClass(string.ascii_uppercase + "234567", 20, 3.4),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.7),
)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The highest entropy, in bits per character, of any ``window`` characters of a run.

    A window's entropy is ``log2(window) - mass / window``, where the mass sums ``c * log2(c)`` over
    the counts of its characters. Each step changes two counts, and the mass by two table entries.
    The counts are packed into a few numbers, since every step makes a copy of them.
    """
    masses = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    gain = lit([after - before for before, after in pairwise(masses)])
    bits = window.bit_length()
    # A character's slot is 64 times the number that holds its count, plus the count's first bit.
    # The last slot is that of a filler, which the window holds before the run begins.
    slots = [
        64 * (i // (63 // bits)) + i % (63 // bits) * bits
        for i in range(len(alphabet) + 1)
    ]
    filler, one = slots[-1], lit(1).cast("long")

    def state(counts: Column, mass: Column, lowest: Column) -> Column:
        return struct(
            counts.alias("counts"), mass.alias("mass"), lowest.alias("lowest")
        )

    def slide(now: Column, step: Column) -> Column:
        counts = now["counts"]
        enters = step["enters"]
        leaves = step["leaves"]

        def count(slot: Column) -> Column:
            shifted = call_function("shiftright", counts[shiftright(slot, 6)], slot)
            return shifted.bitwiseAND((1 << bits) - 1)

        def unit(slot: Column, number: Column) -> Column:
            shifted = call_function("shiftleft", one, slot)
            return when(shiftright(slot, 6) == number, shifted).otherwise(0)

        entering = count(enters) - (enters == leaves).cast("int")
        mass = now["mass"] - gain[count(leaves) - 1] + gain[entering]
        moved = transform(
            counts, lambda packed, i: packed - unit(leaves, i) + unit(enters, i)
        )
        return state(
            moved, mass, when(leaves != filler, least(now["lowest"], now["mass"]))
        )

    def lowest_mass(entering: Column) -> Column:
        def step(slot: Column, i: Column) -> Column:
            leaving = when(i >= window, entering[i - window]).otherwise(filler)
            return struct(slot.alias("enters"), leaving.alias("leaves"))

        fillers = lit([0] * (filler // 64) + [window << filler % 64]).cast(
            "array<long>"
        )
        start = state(fillers, lit(masses[-1]), lit(None).cast("double"))
        steps = transform(entering, step)
        return aggregate(
            steps, start, slide, lambda end: least(end["lowest"], end["mass"])
        )

    def of_stretch(stretch: Column) -> Column:
        def slot_of(char: Column) -> Column:
            return element_at(lit(slots), instr(lit(alphabet), char))

        return let(transform(split(stretch, ""), slot_of), lowest_mass)

    overlapping = f"(?s)(?=(.{{{window},{_STRETCH_CHARS + window - 1}}}+)).{{1,{_STRETCH_CHARS}}}+"
    lowest = array_min(
        transform(regexp_extract_all(run, lit(overlapping), 1), of_stretch)
    )
    return math.log2(window) - lowest / window


def _find_high_entropy_runs(
    text: Column, kind: CharacterClass, allow_list: Sequence[str]
) -> Column:
    member = f"[{re.escape(kind.alphabet)}]"
    allowed = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def measured(run: Column) -> Column:
        parts = regexp_extract_all(run["value"], lit(_PART), 0)
        doubtful = array_join(F.filter(parts, lambda part: ~part.rlike(allowed)), "")
        return as_finding(run, max_window_entropy(doubtful, kind.alphabet, kind.window))

    pattern = f"(?<!{member}){member}{{{kind.window},}}+"
    runs = Rule("entropy", pattern, check=lambda run: ~run.rlike(rf"\A(?:{allowed})\z"))
    findings = transform(runs.matches(text), measured)
    return F.filter(findings, lambda finding: finding["score"] >= kind.min_bits)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The secrets in a text as ``start, end, kind, by_rule, score``, sorted by start.

    Matches of ``RULES`` are always reported. A random-looking run is added whole, as the kind
    ``entropy`` and with its peak entropy as the score, unless another finding covers it or a
    pattern of ``allow_list`` matches all of it. Parts of it, between ``_/+-``, in which a pattern
    is found don't count: so neither is a path of words reported, nor a key hidden by a word before
    it.
    """
    by_rule = transform(find_all_matches(text, RULES), lambda span: as_finding(span))
    return merge_findings(
        by_rule,
        concat(*[_find_high_entropy_runs(text, c, allow_list) for c in classes]),
    )


def scan_secrets(docs: DataFrame, **settings) -> DataFrame:
    """Add ``secrets``, the ``secret_spans`` of each row's whole ``text``.

    A null or empty text has none, and one of any length is searched to its end. A run that is found
    in several classes is reported once. Rows are treated one by one, so repeated rows and null ids
    stay as they are, and no rows give no rows. Other columns stay, but for one called ``secrets``.
    """
    return docs.withColumn("secrets", secret_spans(col("text"), **settings))


def mask_secrets(docs: DataFrame, **settings) -> DataFrame:
    """The same rows and columns, with a mark such as ``[HEX]`` in ``text`` for each secret."""
    return docs.withColumn(
        "text", mask_spans(col("text"), secret_spans(col("text"), **settings))
    )
