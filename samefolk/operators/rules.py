"""Rule-based matching: prioritized match rules and watchlist screening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    explode,
    expr,
    get,
    lit,
    lower,
)

from samefolk.functions.compare import matching_columns
from samefolk.operators.blocking import BLOCK, expand_passes, add_blocking_keys
from samefolk.operators.partners import join_other_origin_keys
from samefolk.runtime.frames import prefix_columns
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import top_n_per_group, lookup_join


def match_by_rule_priority(
    records: DataFrame, rules: Mapping[str, Sequence[str]], scope: Sequence[str] = ()
) -> DataFrame:
    """Return the first rule under which each record matches a record from another party.

    A rule matches when all of its columns are equal. ``n_partners`` is the number of records
    matched by that rule, and ``partner_id`` is the smallest of their ids.
    """
    columns = list(dict.fromkeys(name for rule in rules.values() for name in rule))
    pass_masks = [
        sum(1 << columns.index(name) for name in set(rule)) for rule in rules.values()
    ]
    keyed = expand_passes(records, columns, pass_masks).select(
        *scope, *BLOCK, "origin", "id"
    )
    matches = (
        join_other_origin_keys(keyed, [*scope, *BLOCK])
        .repartition("id")
        .groupBy("id", "pass_id")
        .agg(
            F.min("partner_id").alias("partner_id"),
            F.sum("n_holders").alias("n_partners"),
        )
    )
    return records.join(
        top_n_per_group(matches, ["id"], ["pass_id"], 1, "place"), "id", "left"
    ).select(
        "id",
        get(lit(list(rules)), "pass_id").alias("rule_name"),
        "partner_id",
        expr("coalesce(n_partners, 0) AS n_partners"),
    )


class Watchlist:
    """A watchlist with precomputed blocking keys, reusable for screening multiple batches.

    Each entry has an ``entry_id``, the match columns and ``aliases``, an array of alternative
    values for ``alias_column``. Values are lowercased before comparison.
    """

    def __init__(
        self,
        entries: DataFrame,
        columns: Sequence[str],
        alias_column: str,
        min_score: int,
    ) -> None:
        self._columns = columns
        self._alias_column = alias_column
        self._min_score = min_score
        aliases = expr("transform(coalesce(aliases, array()), name -> lower(name))")
        variants = (
            self._lowered(entries)
            .withColumn("own_name", col(alias_column))
            .withColumn(
                alias_column, explode(array_union(array(alias_column), aliases))
            )
        )
        keyed = add_blocking_keys(variants, columns, min_score).drop(
            "aliases", "pass_mask"
        )
        self._keyed = materialize(prefix_columns(keyed, "entry_", ["entry_id", *BLOCK]))

    def _lowered(self, records: DataFrame) -> DataFrame:
        return records.withColumns({name: lower(name) for name in self._columns})

    def screen(
        self, records: DataFrame, by: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        """Return one row per record and watchlist entry with at least ``min_score`` equal columns.

        Records are identified by the ``by`` columns. ``condition`` is a SQL predicate that filters
        the matches; it can reference the entry's columns with the ``entry_`` prefix.
        """
        keyed = add_blocking_keys(
            self._lowered(records), self._columns, self._min_score
        )
        score = matching_columns(
            self._columns, [f"entry_{name}" for name in self._columns]
        )
        name = self._alias_column
        is_alias_match = expr(
            f"({name} = entry_{name} AND NOT {name} <=> entry_own_name) IS TRUE"
        )
        return (
            lookup_join(keyed, self._keyed, BLOCK)
            .filter(condition)
            .groupBy(*by, "entry_id")
            .agg(
                F.max(score).alias("matching_columns"),
                bool_or(is_alias_match).alias("by_alias"),
            )
        )
