"""Mix data sources to target weights that change over training, using only built-in functions.

Each source has a piecewise linear schedule, given as weights at evenly spaced times from the start
of training to the end. The integral of the schedule determines the source's share of the budget.
Its documents are queued in random order, once per epoch, and each is drawn at the time when the
source's cumulative demand reaches the document's midpoint. Sorting all draws by that time gives the
training order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    element_at,
    expr,
    format_string,
    from_json,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_substr,
    row_number,
    shiftleft,
    struct,
    try_divide,
    when,
    xxhash64,
)

from samefolk.llm.frames import prefilter_by_ids, with_running_total
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

Schedule = Sequence[float]

_SEGMENTS_SCHEMA = "array<struct<t0: double, w0: double, slope: double, before: double, after: double>>"


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    n_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(n_words, lit(0)).cast("long")


def _schedule_segments(schedule: Schedule) -> list[dict]:
    """Return a schedule's linear segments, each with the cumulative weight at its start and end."""
    if not schedule or not all(0 <= weight < float("inf") for weight in schedule):
        raise ValueError(
            f"a schedule needs finite weights of 0 or more, unlike {schedule}"
        )
    segments = list(pairwise(schedule)) or [(schedule[0], schedule[0])]
    n = len(segments)
    areas = pairwise(
        accumulate(((w0 + w1) / 2 / n for w0, w1 in segments), initial=0.0)
    )
    return [
        {
            "t0": i / n,
            "w0": w0,
            "slope": (w1 - w0) * n,
            "before": before,
            "after": after,
        }
        for i, ((w0, w1), (before, after)) in enumerate(zip(segments, areas))
    ]


def _lookup_source_schedule(
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
) -> Column:
    if isinstance(schedules, Mapping):
        names = [json.dumps([name]) for name in schedules]
        names = from_json(lit(f"[{','.join(names)}]"), "array<array<string>>")
        index, schedules = array_position(names, array("source")), [
            [0],
            *schedules.values(),
        ]
    else:
        index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        index %= len(schedules)
    segments_json = json.dumps([_schedule_segments(schedule) for schedule in schedules])
    return from_json(lit(segments_json), f"array<{_SEGMENTS_SCHEMA}>")[
        index.cast("int")
    ]


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over capacity (water-filling).

    Sources saturate in order of capacity over weight. Each is tried as the first unsaturated
    source, and the true level (words per unit of weight) is the maximum over these candidates.
    """
    capacity = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    global_window = Window.partitionBy()
    asc_window = global_window.orderBy(
        try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    saturated_words = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    desc_window = global_window.orderBy(
        try_divide(capacity, weight).desc_nulls_first(), desc("source")
    )
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_level = try_divide(
        F.sum("source_size").over(global_window) * float(budget) - saturated_words,
        remaining_weight,
    )
    level = coalesce(F.max("trial").over(global_window), lit(0.0))
    candidates = sources.withColumn("trial", candidate_level)
    return candidates.withColumn("target", least(capacity, level * weight)).drop(
        "trial"
    )


def _with_progress(draws: DataFrame) -> DataFrame:
    """Add ``progress``, the time from 0 to 1 at which the integral of ``segments`` reaches ``area``."""
    draws = draws.selectExpr("*", "filter(segments, s -> s.after >= area)[0] AS piece")
    draws = draws.selectExpr("*", "area - piece.before AS rest")
    sqrt_discriminant = (
        "sqrt(greatest(piece.w0 * piece.w0 + 2 * piece.slope * rest, 0))"
    )
    return draws.selectExpr(
        "*", f"piece.t0 + 2 * rest / (piece.w0 + {sqrt_discriminant}) AS progress"
    )


@dataclass(frozen=True)
class MixturePlan:
    """The documents sampled for a mixture, and their training order.

    ``documents`` has ``doc_id, source, size, source_size, target`` for every document. ``draws``
    has one row for each time a document is sampled: ``doc_id, source, epoch``, the ``size`` used,
    ``is_cut`` (whether it was truncated), ``progress`` (from 0 to 1) and ``position``, the number
    of words that precede it in training.
    """

    documents: DataFrame
    draws: DataFrame

    def in_training_order(
        self, docs: DataFrame, position_col: str | None = None
    ) -> DataFrame:
        """Return a ``docs`` row per draw, range-sorted by position. Only truncated texts change.

        Set ``position_col`` to store the order in a column, so it survives compaction or any other
        shuffle. It replaces any existing column of that name and can serve as ``order`` for packing.
        """
        word_limit_expr = "if(is_cut, size, NULL) AS n_words"
        positions = materialize(
            self.draws.selectExpr("doc_id", "position", word_limit_expr)
        )
        candidates = prefilter_by_ids(docs, positions, "doc_id").select(
            "doc_id", struct("*").alias("row")
        )
        truncated_text = regexp_substr(
            "row.text", format_string(r"\A(?:\s*+\S++){1,%d}+", "n_words")
        )
        text = when(isnull("n_words"), col("row.text")).otherwise(truncated_text)
        ordered_df = candidates.join(positions, "doc_id").orderBy("position")
        row = col("row").withField("text", text)
        row = row.withField(position_col, col("position")) if position_col else row
        return ordered_df.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    schedules: Mapping[str | None, Schedule] | Sequence[Schedule],
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    cut_last: bool = False,
) -> MixturePlan:
    """Plan a mixture of ``budget`` times the corpus word count, capped at ``max_epochs`` per text.

    ``schedules`` maps sources to their schedules, and omitted sources are not sampled. A list is
    instead assigned round-robin to the sources, sorted by code point with null last. Documents are
    sampled whole, so a source misses its target by at most half a document. With ``cut_last``, each
    source's last draw is truncated to the words still needed, and the error is at most half a word.
    The result is deterministic.

    A null source is treated like any other. A null or blank text has size 0 and is never drawn.
    Rows with a null id are dropped. Rows that share an id are merged into one document, with their
    total size and minimum source. Ties in draw time are broken by id. Other columns are ignored,
    and empty input gives empty output.
    """
    if budget < 0 or max_epochs < 1 or not schedules:
        raise ValueError(
            "a mix needs a schedule, a budget of 0 or more and at least one epoch"
        )
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    sizes = sizes.filter("doc_id IS NOT NULL").groupBy("doc_id")
    sizes = sizes.agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    # Nulls never match in a join, so give the null source its own non-null join key.
    sizes = materialize(
        sizes.withColumn("key", expr("coalesce(concat(':', source), '')"))
    )

    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("segments", _lookup_source_schedule(schedules))
    sources = sources.withColumn("weight", element_at("segments", -1)["after"])
    sources = materialize(_allocate_budget(sources, budget, max_epochs).drop("source"))

    random_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    doc_offsets = with_running_total(
        sizes.filter("size > 0"), "ahead", "size", random_order, ["key"]
    )
    candidates = lookup_join(doc_offsets, sources, ["key"])
    candidates = candidates.selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1:d})) AS epoch"
    )
    offset_expr = "epoch * source_size + ahead"
    size_expr = (
        f"least(size, bigint(round(target)) - ({offset_expr}))" if cut_last else "size"
    )
    candidates = candidates.withColumns(
        {"is_cut": expr(f"{size_expr} < size"), "size": expr(size_expr)}
    )
    candidates = candidates.filter("size > 0").selectExpr(
        "*", f"{offset_expr} + size / 2 AS demand"
    )
    draws = candidates.filter("demand < target").selectExpr(
        "*", "demand / target * weight AS area"
    )
    draws = _with_progress(draws).select(
        "doc_id", "source", "size", "is_cut", "epoch", "progress"
    )

    documents = lookup_join(sizes, sources, ["key"])
    return MixturePlan(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        with_running_total(
            materialize(draws), "position", "size", ["progress", "doc_id", "epoch"]
        ),
    )


def stored_row_order(docs: DataFrame) -> Column:
    """Return a sort key that follows the row order of a sorted Parquet table written by Spark.

    This preserves the training order between jobs without a dedicated column. Falls back to
    ``doc_id`` if the rows are not read directly from files.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return col("doc_id")

    def extract_number(pattern: str) -> Column:
        digits = regexp_extract(file_metadata["file_name"], pattern, 1)
        return coalesce(digits.try_cast("long"), lit(0))

    task_id = extract_number(r"^part-(\d+)")
    file_index = extract_number(r"[-.]c(\d{3,})\.")
    return (
        shiftleft(task_id, 41) + shiftleft(file_index, 31) + file_metadata["row_index"]
    )
