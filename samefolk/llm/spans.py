"""Finding, ordering and masking spans of a text with built-in functions only.

Everything happens within the row, so nothing is shuffled, and the work grows with the text's length
times at most the logarithm of its number of spans. Places count code points from 0, and an end is
exclusive. A span is a struct that begins with ``start, end, kind``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 32
# A text is cut into chunks of this length once, so that no piece is sought from its start.
_CHUNK_CHARS = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by doubling the reach in each pass."""

    def one_pass(totals: Column, reach: Column) -> Column:
        return transform(
            totals,
            lambda x, i: when(i >= reach, combine(totals[i - reach], x)).otherwise(x),
        )

    def all_passes(items: Column) -> Column:
        passes = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), items, one_pass
        )

    return let(values, all_passes)


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of a Java ``pattern`` that pass ``check``.

    ``check`` gets a match's text; a match that fails is dropped, and not searched again. ``hint``
    is a cheaper pattern that occurs in every match. Repeated groups should be possessive, as Java
    would otherwise recurse once per repetition.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    hint: str | None = None

    def matches(self, text: Column) -> Column:
        """Spans with their ``value`` and some unmatched text ``before`` and ``after``."""

        def locate(values: Column, gaps: Column) -> Column:
            steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
            return transform(
                prefix_scan(steps, lambda a, b: a + b),
                lambda end, i: struct(
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    lit(self.kind).alias("kind"),
                    values[i].alias("value"),
                    substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                    substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
                ),
            )

        def locate_any(values: Column) -> Column:
            located = let(split(text, self.pattern), lambda gaps: locate(values, gaps))
            return when(size(values) > 0, located)

        found = let(regexp_extract_all(text, lit(self.pattern), 0), locate_any)
        if self.hint:
            found = when(text.rlike(self.hint), found)
        if self.check:
            found = F.filter(found, lambda span: self.check(span["value"]))
        return coalesce(found, array())


def find_all_matches(text: Column, rules: Sequence[Rule]) -> Column:
    return concat(*[rule.matches(text) for rule in rules])


def as_finding(span: Column, score: Column | None = None) -> Column:
    """A span as ``start, end, kind, by_rule, score``. One found by a fixed rule has no score."""
    return struct(
        *[span[name].alias(name) for name in ("start", "end", "kind")],
        lit(score is None).alias("by_rule"),
        lit(score).cast("double").alias("score"),
    )


def sort_by(spans: Column, keys: Callable[[Column], Sequence[Column]]) -> Column:
    def keyed(span: Column) -> Column:
        named = [key.alias(f"key{i}") for i, key in enumerate(keys(span))]
        return struct(*named, span.alias("span"))

    return transform(sort_array(transform(spans, keyed)), lambda entry: entry["span"])


def _with_prior_max_end(
    spans: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """``body(spans, reach)``, where ``reach[i]`` is the furthest end among the spans before i."""

    def bound(items: Column) -> Column:
        ends = concat(array(lit(0)), transform(items, lambda span: span["end"]))
        return let(prefix_scan(ends, greatest), lambda reach: body(items, reach))

    return let(spans, bound)


def merge_findings(by_rule: Column, scored: Column) -> Column:
    """All findings by start, without the scored ones that lie inside another finding.

    Of equal spans, that of a rule comes first and then that with the higher score.
    """
    ordered = sort_by(
        concat(by_rule, scored), lambda s: (s["start"], -s["end"], -s["score"])
    )
    return _with_prior_max_end(
        ordered,
        lambda spans, reach: F.filter(
            spans, lambda s, i: s["by_rule"] | (s["end"] > reach[i])
        ),
    )


def mask_spans(text: Column, findings: Column) -> Column:
    """The text with ``[KIND]`` in place of each of the findings, which are sorted by start.

    Overlapping ones are masked together, under the kind of the first. Null stays null.
    """

    def rebuild(spans: Column, reach: Column, chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            numbers = sequence(
                *[(at / _CHUNK_CHARS).cast("int") for at in (start, end - 1)]
            )
            around = array_join(transform(numbers, lambda i: chunks[i]), "")
            kept = substring(around, start % _CHUNK_CHARS + 1, end - start)
            return when(start < end, kept).otherwise("")

        def up_to_mask(span: Column, i: Column) -> Column:
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            piece = concat(between(reach[i], span["start"]), mask)
            return when(span["start"] >= reach[i], piece)

        rest = between(element_at(reach, -1), length(text))
        return concat(array_join(transform(spans, up_to_mask), ""), rest)

    def rebuild_if_any(spans: Column, reach: Column) -> Column:
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
        rebuilt = let(chunks, lambda bound: rebuild(spans, reach, bound))
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return _with_prior_max_end(findings, rebuild_if_any)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
