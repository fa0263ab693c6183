"""Normalize the parties' source tables into records for matching."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    transform,
)

from samefolk.runtime.frames import quoted, union_all
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join


def positional_names(n_columns: int) -> list[str]:
    """Return the positional match column names ``c1``, ``c2`` and so on."""
    return [f"c{i}" for i in range(1, n_columns + 1)]


def select_match_columns(
    df: DataFrame, columns: Sequence[str], id_column: str | None = None
) -> DataFrame:
    """Select the match columns under positional names, plus ``id_column`` as ``id`` if given."""
    if (
        isinstance(columns, str)
        or not columns
        or not all(isinstance(c, str) for c in columns)
    ):
        raise ValueError("match columns must be a non-empty list of names")
    id_exprs = [] if id_column is None else [f"{quoted(id_column)} AS id"]
    aliases = zip(columns, positional_names(len(columns)))
    return df.selectExpr(
        *id_exprs, *[f"{quoted(source)} AS {alias}" for source, alias in aliases]
    )


def standardize_schema(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, casting them to string."""
    return df.selectExpr(
        *[f"string({quoted(old)}) AS {quoted(new)}" for old, new in mapping.items()]
    )


def assign_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``id`` to each row, materializing the result so that the ids stay stable."""
    return materialize(df.select(monotonically_increasing_id().alias("id"), "*"))


def check_ids(records: DataFrame) -> DataFrame:
    """Return ``records``, raising ``ValueError`` if an id is null or duplicated within an origin."""
    invalid_row = (
        records.groupBy("id", "origin")
        .count()
        .filter("id IS NULL OR count > 1")
        .first()
    )
    if invalid_row is not None:
        raise ValueError(
            f"origin {invalid_row['origin']} has a missing or repeated id ({invalid_row['id']}); "
            "have ids generated instead"
        )
    return records


def tag_origin(df: DataFrame, origin: int) -> DataFrame:
    """Add an ``origin`` column identifying the source party."""
    return df.select(lit(origin).cast("long").alias("origin"), "*")


def union_parties(parties: Iterable[DataFrame], keep_types: bool = False) -> DataFrame:
    """Union all parties' records, casting the match columns to string.

    With ``keep_types``, columns are first widened to a type common to all parties, so that one
    party's 1 equals another's 1.0. Incompatible types then raise an error.
    """

    def cast_to_string(records: DataFrame) -> DataFrame:
        match_columns = [c for c in records.columns if c not in ("origin", "id")]
        return records.withColumns(
            {c: col(quoted(c)).cast("string") for c in match_columns}
        )

    return (
        cast_to_string(union_all(parties))
        if keep_types
        else union_all(map(cast_to_string, parties))
    )


def prepare_party_records(
    parties: Mapping[int, DataFrame],
    columns: Sequence[str],
    id_column: str | None,
    keep_types: bool = False,
) -> DataFrame:
    """Combine party tables into ``origin``, a validated or generated ``id``, and match columns."""
    tagged_dfs = [
        tag_origin(select_match_columns(df, columns, id_column), origin)
        for origin, df in parties.items()
    ]
    records = union_parties(tagged_dfs, keep_types)
    records = assign_ids(records) if id_column is None else check_ids(records)
    return records.select("origin", "id", *positional_names(len(columns)))


def phonetic_encode(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the values of ``columns`` with their Soundex codes, so that Smith matches Smyth."""
    return records.withColumns({c: expr(f"soundex({quoted(c)})") for c in columns})


def sample_records(
    records: DataFrame, fraction: float, seed: int, key: str = "entity_ref"
) -> DataFrame:
    """Sample deterministically by hashing ``key``, so records sharing a key stay together."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    hash_sql = f"bigint(conv(left(md5(concat('{seed:d}:', {quoted(key)})), 8), 16, 10))"
    return records.filter(f"{hash_sql} < {math.ceil(fraction * 2**32)}")


def map_attribute_positions(
    linkages: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Map each linkage's match columns to zero-based ``slots`` in ``attributes`` (-1 if absent)."""
    attribute_names = lit(list(attributes))
    slots = transform(
        "match_columns", lambda name: array_position(attribute_names, name) - 1
    )
    return linkages.select("linkage_id", slots.cast("array<int>").alias("slots"))


def select_linkage_match_values(
    records: DataFrame, linkages: DataFrame, attributes: Sequence[str], n_columns: int
) -> DataFrame:
    """Select each record's match values, for linkages with exactly ``n_columns`` match columns.

    Match columns missing from ``attributes`` are null.
    """
    slots = map_attribute_positions(linkages, attributes).filter(
        f"size(slots) = {n_columns}"
    )
    values_sql = f"array({', '.join(map(quoted, attributes))})"
    match_exprs = [
        f"get({values_sql}, slots[{i}]) AS {c}"
        for i, c in enumerate(positional_names(n_columns))
    ]
    return lookup_join(records, slots, ["linkage_id"]).selectExpr(
        "linkage_id", "origin", "id", *match_exprs
    )
