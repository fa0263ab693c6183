"""Run a pipeline of corpus stages, each reading the persisted output of the previous stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from samefolk.llm.tables import read_table
from samefolk.runtime import folders
from samefolk.runtime.scratch import scratch_scope
from samefolk.sources.store import Store

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

log = logging.getLogger(__name__)


def rows_per_stage(store: Store) -> dict[str, int]:
    """Return the output row count of each completed stage, in execution order."""
    return dict(store.note("rows") or {})


def run_stages(
    store: Store,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    keep_all: bool = False,
) -> DataFrame:
    """Apply named stages to the ``documents`` table in ``data_dir`` and return the final output.

    Each stage's output is committed to the store under the stage name, so an interrupted run
    resumes after the last completed stage. Resuming with a different data directory, or different
    names for the completed stages, raises an error. Changes to the directory's contents or to the
    stages' logic are not detected.

    When a stage completes, its intermediate tables are deleted. So is the previous stage's output,
    unless ``keep_all`` is set. At most two copies of the corpus are then on disk, and no unmasked
    copy remains at the end. Tables written by an earlier run are logged instead of deleted.
    """
    spark = store.spark
    names = [name for name, _ in stages]
    completed = rows_per_stage(store)
    source = {"folder": folders.qualify_path(spark, data_dir)}
    if not names or len(set(names)) < len(names):
        raise ValueError(
            f"there must be stages, each with a name of its own, unlike {names}"
        )
    if completed and (
        store.note("source") != source or list(completed) != names[: len(completed)]
    ):
        raise ValueError(
            f"{store.root} holds the stages {list(completed)} of {store.note('source')}"
        )

    previous = next(reversed(completed), None)
    for name, stage in stages[len(completed) :]:
        docs = (
            store.read(previous)
            if previous
            else read_table(spark, data_dir, "documents")
        )
        drop_previous = previous is not None and not keep_all
        with scratch_scope(spark), store.transaction():
            completed[name] = store.save(name, stage(spark, docs, data_dir)).count()
            store.set_note("source", source)
            store.set_note("rows", dict(completed))
            if drop_previous:
                store.drop(previous)
        log.info("stage %s gave %d rows", name, completed[name])
        for path in store.erase_replaced(previous) if drop_previous else ():
            log.warning(
                "%s is no longer needed; an earlier run wrote it, so it stays", path
            )
        previous = name
    return store.read(previous)
