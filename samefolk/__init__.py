"""Multi-party record linkage on Apache Spark."""

from samefolk.api import (
    BlockIndex,
    Resolution,
    build_hashed_index,
    build_index,
    compare_presets,
    request_matches,
    resolve_entities,
    resolve_files,
)
from samefolk.config import PRESETS, MatchingConfig
from samefolk.kept_index import KeptIndex, make_probe
from samefolk.runtime.scratch import scratch_scope
from samefolk.sources.files import read_csv, read_dataset, read_headerless_csv
from samefolk.sources.probes import Probe
from samefolk.sources.rejects import CheckedLines, read_checked
from samefolk.sources.store import Store
from samefolk.sources.withdrawals import Erasure, UnfinishedErasure

__all__ = [
    "PRESETS",
    "BlockIndex",
    "CheckedLines",
    "Erasure",
    "KeptIndex",
    "MatchingConfig",
    "Probe",
    "Resolution",
    "Store",
    "UnfinishedErasure",
    "build_index",
    "compare_presets",
    "make_probe",
    "read_checked",
    "read_csv",
    "read_dataset",
    "read_headerless_csv",
    "request_matches",
    "resolve_entities",
    "resolve_files",
    "scratch_scope",
]
