"""Blocking pass selection for tables too wide to run one pass per column combination.

Matching on 12 of 20 columns would take 125,970 passes. By the pigeonhole principle, 20 passes of
three columns find the same pairs, plus false positives that must be filtered out afterwards. Wider
passes produce fewer false positives, but more of them are needed. The width is chosen from column
statistics and affects only performance, not the result.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from samefolk.functions.keys import masked_digest, null_mask
from samefolk.operators.blocking import covering_passes
from samefolk.operators.partners import union_sides
from samefolk.operators.prepare import positional_names
from samefolk.runtime.frames import quoted

MAX_WIDE_COLUMNS = 63

_FINGERPRINT_BITS = 9
_FINGERPRINTS_PER_WORD = 63 // _FINGERPRINT_BITS

log = logging.getLogger(__name__)


def hash_columns(
    records: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Select ``keep_cols`` and a positionally named 32-bit hash of each column, preserving nulls."""
    if len(columns) > MAX_WIDE_COLUMNS:
        raise ValueError(
            f"at most {MAX_WIDE_COLUMNS} columns can be compared, not {len(columns)}"
        )
    name_pairs = zip(map(quoted, columns), positional_names(len(columns)))
    hash_exprs = [
        f"if({col} IS NULL, NULL, hash(string({col}))) AS {alias}"
        for col, alias in name_pairs
    ]
    return records.selectExpr(*keep_cols, *hash_exprs)


def select_cheapest_passes(
    left: DataFrame,
    right: DataFrame,
    hash_cols: Sequence[str],
    min_score: int,
    scope: Sequence[str],
) -> list[int]:
    """Return the ``covering_passes`` that minimize blocking keys plus expected candidate pairs.

    Each column's probability of agreeing by chance is computed over all rows. Columns are assumed
    to be independent.
    """
    if not 1 <= min_score <= len(hash_cols):
        raise ValueError(
            f"a pair can have from 1 to {len(hash_cols)} equal columns, not {min_score}"
        )
    values = union_sides(left, right, [*scope, *hash_cols]).selectExpr(
        *scope,
        "is_left",
        f"posexplode(array({', '.join(hash_cols)}, 0)) AS (place, code)",
    )
    value_counts = values.filter("code IS NOT NULL").groupBy(*scope, "place", "code")
    value_counts = value_counts.agg(
        count("*").alias("n"), count_if("is_left").alias("n_left")
    )
    sums = F.sum("n"), expr("sum(double(n_left) * (n - n_left))")
    column_stats = {
        pos: stats for pos, *stats in value_counts.groupBy("place").agg(*sums).collect()
    }
    n_rows, n_pairs = column_stats.get(len(hash_cols), (0, 0))
    agreement_probs = [
        column_stats.get(pos, (0, 0))[1] / (n_pairs or 1)
        for pos in range(len(hash_cols))
    ]

    def estimate_cost(passes: list[int]) -> float:
        selectivities = (
            math.prod(p for i, p in enumerate(agreement_probs) if mask >> i & 1)
            for mask in passes
        )
        return len(passes) * n_rows + n_pairs * sum(selectivities)

    ranked_positions = sorted(range(len(hash_cols)), key=agreement_probs.__getitem__)
    pass_sets = (
        covering_passes(ranked_positions, min_score, width)
        for width in range(1, min_score + 1)
    )
    passes = min(filter(None, pass_sets), key=estimate_cost)
    log.info("joining on %d passes of %d columns", len(passes), passes[0].bit_count())
    return passes


def explode_signatures(
    records: DataFrame, hash_cols: Sequence[str], passes: Sequence[int]
) -> DataFrame:
    """Like ``expand_passes``, but for ``hash_columns`` output, with a 64-bit hash as ``block_key``."""
    masks = f"array({', '.join(f'{mask}L' for mask in passes)})"
    keyed = records.withColumn("_nulls", null_mask(hash_cols))
    keyed = keyed.selectExpr("*", f"posexplode({masks}) AS (pass_id, pass_mask)")
    keyed = keyed.filter("pass_mask & _nulls = 0").drop("_nulls")
    return keyed.withColumn("block_key", masked_digest(hash_cols, "pass_mask")).drop(
        "pass_mask"
    )


def pack_fingerprints(hash_cols: Sequence[str], is_left: bool) -> dict[str, Column]:
    """Pack a short fingerprint of each hash column into 64-bit words.

    Nulls get a different sentinel on each side, so they never match.
    """

    def shifted_fingerprint_sql(pos: int, col: str) -> str:
        fingerprint = (
            f"coalesce(pmod({col}, {(1 << _FINGERPRINT_BITS) - 2}) + 2L, {is_left:d})"
        )
        return f"shiftleft({fingerprint}, {pos * _FINGERPRINT_BITS})"

    return {
        f"print_{i}": expr(
            " | ".join(
                shifted_fingerprint_sql(pos, col) for pos, col in enumerate(word_cols)
            )
        )
        for i, word_cols in enumerate(batched(hash_cols, _FINGERPRINTS_PER_WORD))
    }


def count_equal_fingerprints(n_columns: int) -> Column:
    """Count a pair's equal fingerprints, an upper bound on its number of equal columns."""
    comparisons = []
    for word, pos in (divmod(i, _FINGERPRINTS_PER_WORD) for i in range(n_columns)):
        mask = ((1 << _FINGERPRINT_BITS) - 1) << pos * _FINGERPRINT_BITS
        comparisons.append(
            f"int((left_print_{word} ^ right_print_{word}) & {mask}L = 0)"
        )
    return expr(" + ".join(comparisons))
