"""Learn nicknames and spelling variants from records labelled as the same entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from samefolk.functions.text import lower_and_trim
from samefolk.operators.cooccurrence import find_cooccurring_items
from samefolk.operators.evaluation import LABEL
from samefolk.runtime.frames import unpivot_attributes
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join


def find_spelling_variants(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find pairs of values in the same column that co-occur in two or more entities.

    ``confidence`` is the fraction of entities with the rarer value that also have the other value.
    """
    values = unpivot_attributes(records, [LABEL], columns).withColumn(
        "value", lower_and_trim("value")
    )
    entity_values = materialize(values.dropna().distinct())
    pairs = find_cooccurring_items(entity_values, LABEL, "value", ["attribute_name"])
    entity_counts = entity_values.groupBy("attribute_name", "value").count()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            entity_counts.toDF("attribute_name", side, f"n_{side}"),
            ["attribute_name", side],
        )
    return pairs.select(
        "attribute_name",
        expr("a AS value_a"),
        expr("b AS value_b"),
        expr("n_holders AS n_entities"),
        expr("n_holders / least(n_a, n_b) AS confidence"),
    )
