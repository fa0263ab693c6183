"""Pure Python reference implementations of jobs whose results can't be expressed in SQL."""

from collections import Counter, defaultdict
from itertools import combinations

from samefolk.sources.tables import CORE_ATTRIBUTES


def score(a: dict, b: dict) -> int:
    return sum(a[name] is not None and a[name] == b[name] for name in CORE_ATTRIBUTES)


def allowed_pairs(
    study_records: list[dict], dataset: int
) -> dict[tuple[int, int], int]:
    """Return the score of each pair between dataset 1 and ``dataset`` that scores at least 3."""
    left_records, right_records = (
        [r for r in study_records if r["dataset"] == n] for n in (1, dataset)
    )
    return {
        (a["record_id"], b["record_id"]): pair_score
        for a in left_records
        for b in right_records
        if (pair_score := score(a, b)) >= 3
    }


def connected_components(edges) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _with_cluster_sizes(cluster_by_record: dict[int, int]) -> list[tuple]:
    sizes = Counter(cluster_by_record.values())
    return [
        (record, cluster, sizes[cluster])
        for record, cluster in cluster_by_record.items()
    ]


def centre_clusters(records: list[dict]) -> list[tuple]:
    centres, centre_by_record = [], {}
    for record in sorted(records, key=lambda r: r["record_id"]):
        matching_centres = (
            c
            for c in centres
            if c["linkage_id"] == record["linkage_id"] and score(c, record) >= 3
        )
        centre = next(matching_centres, record)
        if centre is record:
            centres.append(record)
        centre_by_record[record["record_id"]] = centre["record_id"]
    return _with_cluster_sizes(centre_by_record)


def merge_closure(study_records: list[dict]) -> list[tuple]:
    value_sets = {
        r["record_id"]: [{r[name]} - {None} for name in CORE_ATTRIBUTES]
        for r in study_records
    }
    cluster_by_record = {record: record for record in value_sets}
    while True:
        for a, b in combinations(sorted(value_sets), 2):
            if sum(bool(x & y) for x, y in zip(value_sets[a], value_sets[b])) >= 4:
                value_sets[a] = [
                    x | y for x, y in zip(value_sets[a], value_sets.pop(b))
                ]
                cluster_by_record = {
                    record: a if cluster == b else cluster
                    for record, cluster in cluster_by_record.items()
                }
                break
        else:
            return _with_cluster_sizes(cluster_by_record)


def greedy_pairs(study_records: list[dict]) -> list[tuple]:
    matches = []
    for dataset in {r["dataset"] for r in study_records} - {1}:
        matched_ids = set()
        for (left, right), pair_score in sorted(
            allowed_pairs(study_records, dataset).items(), key=lambda p: (-p[1], p[0])
        ):
            if not {left, right} & matched_ids:
                matched_ids |= {left, right}
                matches.append((right, left, dataset, pair_score))
    return matches


def max_matching_score(pair_scores: dict[tuple[int, int], int]) -> int:
    """Return the maximum one-to-one matching score by enumerating subsets of right records."""
    candidates_by_left = defaultdict(list)
    for (left, right), pair_score in pair_scores.items():
        candidates_by_left[left].append((right, pair_score))
    totals = {frozenset(): 0}
    for candidates in candidates_by_left.values():
        for used, total in list(totals.items()):
            for right, pair_score in candidates:
                if right not in used:
                    totals[used | {right}] = max(
                        totals.get(used | {right}, 0), total + pair_score
                    )
    return max(totals.values())


def grams(values, size: int) -> set[str]:
    text = " ".join(value for value in values if value is not None).lower()
    return {text[i : i + size] for i in range(len(text) - size + 1)}


def area_under_roc(labelled_scores: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        [s for s, label in labelled_scores if label is target]
        for target in (True, False)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def find_bridges(records: list[dict]) -> list[tuple]:
    """Find bridges by removing each match edge and checking whether its endpoints disconnect."""
    sorted_records = sorted(records, key=lambda record: record["record_id"])
    matches = {
        (a["record_id"], b["record_id"]): pair_score
        for a, b in combinations(sorted_records, 2)
        if a["linkage_id"] == b["linkage_id"] and (pair_score := score(a, b)) >= 3
    }
    bridges = []
    for (a, b), pair_score in matches.items():
        labels = connected_components([*(matches.keys() - {(a, b)}), (a, a), (b, b)])
        if labels[a] != labels[b]:
            sizes = Counter(labels.values())
            bridges.append(
                (
                    a,
                    b,
                    pair_score,
                    min(labels[a], labels[b]),
                    sizes[labels[a]],
                    sizes[labels[b]],
                )
            )
    return bridges
