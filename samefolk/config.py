"""Configuration for score-based matching and key hashing."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

STRATEGIES = ("max_similarity", "threshold")


@dataclass(frozen=True)
class MatchingConfig:
    """Match criteria and assignment strategy for record pairs.

    A pair qualifies when at least ``min_columns`` columns match and the fraction of matching
    columns is at least ``threshold``. If ``phonetic`` is set, ``phonetic_columns`` (all columns by
    default) are compared by Soundex code instead of by value. The ``max_similarity`` strategy
    assigns each right record to its best left match; ``threshold`` accepts every qualifying pair.
    """

    threshold: float = 0.6
    min_columns: int = 3
    phonetic: bool = True
    phonetic_columns: Sequence[str] | None = None
    strategy: str = "max_similarity"

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1:
            raise ValueError(
                f"threshold must lie between 0 and 1, not {self.threshold}"
            )
        if self.min_columns < 0:
            raise ValueError(
                f"min_columns must not be negative, but is {self.min_columns}"
            )
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"strategy must be one of {STRATEGIES}, not {self.strategy!r}"
            )

    def min_score(self, n_columns: int) -> int:
        """Return the minimum number of the ``n_columns`` that must match for a pair to qualify."""
        if self.min_columns > n_columns:
            raise ValueError(
                f"min_columns is {self.min_columns}, but there are {n_columns} columns"
            )
        scores = range(self.min_columns, n_columns + 1)
        return next(score for score in scores if score / n_columns >= self.threshold)

    def encoded_columns(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` that is phonetically encoded."""
        selected_columns = (
            columns if self.phonetic_columns is None else self.phonetic_columns
        )
        if unknown := [name for name in selected_columns if name not in columns]:
            raise ValueError(f"phonetic columns {unknown} are not match columns")
        return list(selected_columns) if self.phonetic else []


PRESETS = {
    "conservative": MatchingConfig(threshold=0.8, min_columns=4),
    "balanced": MatchingConfig(threshold=0.6, min_columns=3),
    "liberal": MatchingConfig(threshold=0.4, min_columns=2),
}
BALANCED_PRESET = PRESETS["balanced"]

# For trial runs only: hashes with a publicly known salt are vulnerable to dictionary attacks.
PUBLIC_SALT = "public-trial-salt"


def salt_or_default(salt: str | None, output_dir: str | None) -> str:
    """Return ``salt``, falling back to the public salt only for trial runs (no ``output_dir``)."""
    if salt is not None:
        return salt
    if output_dir is not None:
        raise ValueError("hashes that are kept in an output folder need a secret salt")
    logging.getLogger(__name__).warning(
        "no salt was given, so the hashes protect nothing"
    )
    return PUBLIC_SALT
