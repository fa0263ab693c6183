"""Record linkage for publications and their authors across bibliographic providers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    col,
    concat,
    count,
    expr,
    get,
    left,
    lit,
    size,
    sort_array,
    transform,
    try_element_at,
)

from samefolk.functions.compare import jaccard, set_overlap_counts
from samefolk.functions.text import words
from samefolk.operators.components import label_components
from samefolk.operators.cooccurrence import find_four_cycles
from samefolk.operators.pairs import cross_origin_join, fetch_pairs
from samefolk.operators.prepare import assign_ids
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join, with_group_aggregates


def _extract_surname(author: Column) -> Column:
    return try_element_at(words(author), lit(-1))


def _name_key(author: Column) -> Column:
    """Return the author's first initial and surname, or null if the name has no words."""
    return concat(
        left(get(words(author), 0), lit(1)), lit(" "), _extract_surname(author)
    )


def _with_rarest_words(entries: DataFrame, min_similarity: float) -> DataFrame:
    """Return enough of each title's ``rarest`` words that any two similar titles must share one."""
    title_words = entries.selectExpr("id", "explode(words) AS word")
    words_by_frequency = "sort_array(collect_list(struct(n_uses, word)))"
    prefix_length = f"int(count(*) - ceil(count(*) * {min_similarity!r}BD) + 1)"
    return (
        with_group_aggregates(title_words, ["word"], n_uses=count("*"))
        .groupBy("id")
        .agg(expr(f"slice({words_by_frequency}, 1, {prefix_length}) AS rarest"))
    )


def link_titles(
    citations: DataFrame, min_similarity: float, max_year_gap: int
) -> DataFrame:
    """Return all cross-provider pairs with similar titles, a shared surname and close years.

    Candidates must share a surname and one of their rarest words (prefix filtering), which causes
    no false negatives. Jaccard similarity is then computed on the full titles.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"min_similarity must lie above 0 and at most at 1, not {min_similarity}"
        )
    entries = citations.select(
        col("citation_id").alias("id"),
        col("provider").alias("origin"),
        col("pub_year").cast("long").alias("year"),
        array_distinct(words("title")).alias("words"),
        array_distinct(array_compact(transform("authors", _extract_surname))).alias(
            "surnames"
        ),
    )
    entries = materialize(entries).filter("size(words) > 0 AND size(surnames) > 0")
    keyed = materialize(
        entries.join(_with_rarest_words(entries, min_similarity), "id")
        .selectExpr(
            "id", "origin", "year", "size(words) AS size", "surnames", "inline(rarest)"
        )
        .filter("n_uses > 1")
        .selectExpr(
            "id", "origin", "year", "size", "word", "explode(surnames) AS surname"
        )
    )
    size_ratio = expr("least(left_size, right_size) / greatest(left_size, right_size)")
    candidates = (
        cross_origin_join(
            keyed, keyed, ["word", "surname"], "left_origin < right_origin"
        )
        .filter(f"coalesce(abs(left_year - right_year), 0) <= {max_year_gap:d}")
        .filter(size_ratio >= min_similarity)
        .selectExpr(
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
        )
        .distinct()
    )
    tokens = entries.select("id", "words", "surnames")
    scored_pairs = fetch_pairs(candidates, tokens, tokens).select(
        "left_id",
        "right_id",
        jaccard(*set_overlap_counts("left_words", "right_words")).alias(
            "title_similarity"
        ),
        size(array_intersect("left_surnames", "right_surnames")).alias(
            "shared_surnames"
        ),
    )
    return scored_pairs.filter(col("title_similarity") >= min_similarity)


def _link_mentions(mentions: DataFrame) -> DataFrame:
    """Link mentions to the same name in an ``other`` citation.

    Returns enough links to connect each person's mentions, rather than all pairs.
    """
    duplicate_links = mentions.filter("citation_id != original").selectExpr(
        "name_key", "citation_id", "original AS other"
    )
    originals = mentions.filter("citation_id = original").select(
        "citation_id", "name_key"
    )
    by_names, by_citations = find_four_cycles(originals, "citation_id", "name_key")
    links_to_first = by_names.filter("citation_id != first").selectExpr(
        "explode(array(name_key, other)) AS name_key", "citation_id", "first AS other"
    )
    return union_all(
        [duplicate_links, links_to_first.distinct(), by_citations.drop("first")]
    )


def cluster_authors(citations: DataFrame) -> DataFrame:
    """Cluster mentions of the same name (initial and surname) connected by shared co-authors."""
    name_keys = sort_array(
        array_distinct(array_compact(transform("authors", _name_key)))
    )
    author_sets = citations.dropna(subset="authors").select(
        "citation_id", name_keys.alias("team")
    )
    # Citations with the same set of two or more authors are all linked, so search only the first.
    author_sets = with_group_aggregates(
        author_sets, ["team"], "citation_id", original=F.min("citation_id")
    )
    mentions = assign_ids(
        author_sets.selectExpr(
            "citation_id",
            "if(size(team) > 1, original, NULL) AS original",
            "explode(team) AS name_key",
        )
    )
    sources = _link_mentions(mentions).join(mentions, ["name_key", "citation_id"])
    targets = mentions.selectExpr("name_key", "citation_id AS other", "id AS other_id")
    edges = lookup_join(sources, targets, ["name_key", "other"]).select(
        "id", "other_id"
    )
    persons = with_group_aggregates(
        label_components(mentions, edges, "person"),
        ["person"],
        first_citation=F.min("citation_id"),
        n_mentions=count("*"),
    )
    return persons.select("citation_id", "name_key", "first_citation", "n_mentions")
