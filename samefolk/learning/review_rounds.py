"""Active learning in rounds: select pairs for review, ingest the answers, retrain and repeat.

Questions and answers are persisted in a store, so the steps can run days apart. A verdict is used
only if its review was requested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, when

from samefolk.learning.classifier import PairClassifier, fold_of, ranking_quality
from samefolk.learning.verdicts import select_informative_pairs
from samefolk.runtime.scratch import materialize, scratch_scope
from samefolk.sources.store import Store

QUESTIONS_TABLE = "questions"
ANSWERS_TABLE = "answers"
LEARNING_CURVE_TABLE = "learning_curve"


class ActiveLearningLoop:
    """Runs review rounds over partially labelled ``pairs`` from ``review_features``."""

    def __init__(self, store: Store, pairs: DataFrame, features: Sequence[str]) -> None:
        self.store = store
        self._pairs = pairs
        self._features = features
        if not store.has(LEARNING_CURVE_TABLE):
            self._fit(None)

    @property
    def n_asked(self) -> int:
        """The number of question rounds issued so far."""
        return (self.store.note(QUESTIONS_TABLE) or {}).get("round_no", 0)

    @property
    def n_answered(self) -> int:
        """The latest round after which answers were ingested."""
        return self.store.note(ANSWERS_TABLE)["round_no"]

    def _labelled(self) -> DataFrame:
        if not self.store.has(ANSWERS_TABLE):
            return self._pairs
        with_answers = self._pairs.join(
            self.store.read(ANSWERS_TABLE), "review_id", "left"
        )
        fold = when(isnull("is_match"), col("fold")).otherwise(
            fold_of("left_id", "right_id")
        )
        updated_columns = {"label": coalesce("label", "is_match"), "fold": fold}
        return materialize(with_answers.withColumns(updated_columns).drop("is_match"))

    def _fit(self, previous_model: PairClassifier | None) -> None:
        """Train and save a new model, and record its metrics on the initially labelled pairs."""
        with scratch_scope(self.store.spark), self.store.transaction():
            model = PairClassifier.fit(
                self._labelled(), self._features, earlier=previous_model
            )
            model.save(self.store)
            scored = self._pairs.withColumn("probability", model.probability("fold"))
            metrics = ranking_quality(scored).selectExpr(
                f"{self.n_asked} AS round_no", "*"
            )
            self.store.append(LEARNING_CURVE_TABLE, metrics)
            self.store.set_note(ANSWERS_TABLE, {"round_no": self.n_asked})

    def ask(self, n_pairs: int) -> DataFrame:
        """Save and return the next round's questions: the most informative pairs not yet asked."""
        round_no = self.n_asked + 1
        model = PairClassifier.load(self.store)
        with scratch_scope(self.store.spark), self.store.transaction():
            pairs = self._labelled()
            if self.store.has(QUESTIONS_TABLE):
                asked = pairs.join(
                    self.store.read(QUESTIONS_TABLE), "review_id", "left_semi"
                )
                pairs = pairs.join(
                    asked.filter("label IS NULL"), ["left_id", "right_id"], "anti"
                )
            selected = select_informative_pairs(pairs, model, 1, n_pairs).drop(
                "batch_no"
            )
            self.store.append(
                QUESTIONS_TABLE, selected.selectExpr(f"{round_no} AS round_no", "*")
            )
            self.store.set_note(QUESTIONS_TABLE, {"round_no": round_no})
        return self.store.read(QUESTIONS_TABLE).filter(col("round_no") == round_no)

    def tell(self, verdicts: DataFrame) -> None:
        """Ingest ``review_id, is_match`` answers to open questions and retrain the model.

        A question stays open if its answers conflict or are all null.
        """
        if not self.n_asked:
            raise ValueError("nothing has been asked yet")
        new_answers = verdicts.join(
            self.store.read(QUESTIONS_TABLE), "review_id", "left_semi"
        )
        if self.store.has(ANSWERS_TABLE):
            new_answers = new_answers.join(
                self.store.read(ANSWERS_TABLE), "review_id", "left_anti"
            )
        consensus = expr(
            "if(min(is_match) = max(is_match), min(is_match), NULL) AS is_match"
        )
        with self.store.transaction():
            self.store.append(
                ANSWERS_TABLE, new_answers.groupBy("review_id").agg(consensus).dropna()
            )
            self._fit(PairClassifier.load(self.store))

    def history(self) -> DataFrame:
        """Return every question with its ``probability`` when asked and, if set, ``is_match``."""
        questions = self.store.read(QUESTIONS_TABLE)
        if not self.store.has(ANSWERS_TABLE):
            return questions.withColumn("is_match", lit(None).cast("boolean"))
        return questions.join(self.store.read(ANSWERS_TABLE), "review_id", "left")
