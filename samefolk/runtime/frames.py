"""Small helpers for transforming DataFrames."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once. Predicate pushdown would otherwise duplicate it."""
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def tree_reduce[T](combine: Callable[[T, T], T], items: Sequence[T]) -> T:
    """Reduce items as a balanced tree, since a linear chain would nest too deeply for Spark."""
    if len(items) == 1:
        return items[0]
    mid = len(items) // 2
    return combine(tree_reduce(combine, items[:mid]), tree_reduce(combine, items[mid:]))


def any_of(conditions: Sequence[str]) -> Column:
    """Combine SQL conditions with OR."""
    return F.expr(tree_reduce("({} OR {})".format, conditions or ["false"]))


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Add ``prefix`` to every column name except those in ``exclude``."""
    return df.toDF(*[name if name in exclude else prefix + name for name in df.columns])


def cross_join_params(
    df: DataFrame, param_rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Cross join ``df`` with a small set of parameter rows described by the DDL ``schema``."""
    struct_type = StructType.fromDDL(schema)
    params_json = json.dumps([dict(zip(struct_type.names, row)) for row in param_rows])
    return df.select("*", inline(from_json(lit(params_json), ArrayType(struct_type))))


def create_params_df(
    spark: SparkSession, param_rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few parameter rows, such that the optimizer knows it is small."""
    return cross_join_params(spark.range(0, 1, 1, 1).drop("id"), param_rows, schema)


def sum_metrics(dfs: Iterable[DataFrame], group_by: Sequence[str] = ()) -> DataFrame:
    """Sum metrics across DataFrames, per ``group_by`` key or globally. Missing metrics are 0."""
    combined_df = union_all(dfs)
    metric_columns = [name for name in combined_df.columns if name not in group_by]
    return combined_df.groupBy(*group_by).agg(
        *[F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in metric_columns]
    )


def unpivot_attributes(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to rows of ``id_columns``, ``attribute_name`` and ``value``, keeping nulls."""
    return df.unpivot(
        list(id_columns), [quoted(c) for c in columns], "attribute_name", "value"
    )
