"""Finding and masking personal data by boosted trees over candidate spans.

Fixed rules find values that can be validated. Beyond them, loose generators propose overlapping
candidates, boosted trees score each by its format and the words around it, and a threshold per kind
selects among them. Applying the model takes built-in functions only, and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    create_map,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
    xxhash64,
)

from samefolk.llm.boosting import N_BINS, BoostedTrees, fit_boosted_trees
from samefolk.llm.pii_examples import generate_synthetic_examples
from samefolk.llm.spans import (
    Rule,
    find_all_matches,
    as_finding,
    let,
    mask_spans,
    merge_findings,
)


def _count_chars(value: Column, characters: str) -> Column:
    return length(regexp_replace(value, f"[^{characters}]+", ""))


def _is_card_number(value: Column) -> Column:
    """Whether the value has 13 to 19 digits that pass Luhn's check."""

    def term(char: Column, place: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (place % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    digits = split(reverse(regexp_replace(value, "[^0-9]+", "")), "")
    total = aggregate(transform(digits, term), lit(0), lambda a, b: a + b)
    return _count_chars(value, "0-9").between(13, 19) & (total % 10 == 0)


def _is_ipv4_address(value: Column) -> Column:
    """Whether the value is four numbers of at most 255, with any leading zeros, between dots."""
    part = "(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


# A match can only begin where a run begins or the last match ended. Saying so changes no result,
# and keeps the search linear on long runs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: _count_chars(value, "0-9").between(9, 15),
    ),
)

CANDIDATE_RULES = (
    Rule(
        "email",
        r"(?U)(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
        hint=r"@|[\[(]at",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){2,}+"),
    Rule("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){2,7}+", hint=":"),
    Rule(
        "card",
        r"(?<![0-9])[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?(?![0-9])",
    ),
    Rule("card", r"[0-9]{12,}+"),
    Rule(
        "phone",
        r"[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
        lambda run: _count_chars(run, "0-9") < 20,
    ),
    Rule("phone", r"(?:\+|(?<![0-9][ .-]?)0)[0-9](?: ?[0-9]){8,12}(?![0-9])"),
    Rule(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3} ?)?\(?[0-9]{3}[ ).-]{1,2}[0-9]{3}[ .-][0-9]{4}",
    ),
    Rule("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    Rule("iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?"),
    Rule("birth", r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])"),
)
PII_KINDS = tuple(dict.fromkeys(rule.kind for rule in (*RULES, *CANDIDATE_RULES)))
# Every match of a rule or generator holds one of these characters.
_ANY_HINT_PATTERN = r"[0-9@:(\[]"

# Words that announce a phone, a card, an address, a social security number, a birth date, a
# reference number, a version, a way to reach someone and a moment.
CONTEXT_KEYWORDS = (
    "call|phone|tel|telefon|teléfono|téléphone|tél|mobile|cell|fax",
    "card|visa|mastercard|amex|karte|carte|tarjeta",
    "ip|host|server|from",
    "ssn|social security",
    "born|birth|birthday|dob|geboren|né|née|nacido|nacida",
    "order|invoice|tracking|serial|ref|part|ticket|isbn|sku",
    "version|release|build|section",
    "(?:my|her|his|our|their|home|work) number|ring|reach|text|dial",
    "time|timestamp|ts|epoch|created|updated",
)
_MAX_EXTRA_CHARS = 4
_COUNTED_CHAR_CLASSES = ("0-9", r"\p{L}", " ", ".", r"\-", ":", "/", "()")
# Beginnings of phone numbers, ISBNs and Unix times, a decimal fraction, a domain and a file name.
_SHAPE_PATTERNS = (
    r"^\+",
    "^0",
    "^97[89]",
    "^1[0-9]++$",
    r"^[0-9]++\.[0-9]++$",
    r"[.\])] ?\p{L}{2,}$",
    r"(?i)\.(?:png|jpe?g|gif|svg|js|css)$",
)


def candidate_features(span: Column) -> Column:
    """Small whole numbers that describe a candidate's format and its context."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    format_features = [
        *[span["kind"] == kind for kind in PII_KINDS],
        length(value),
        *[_count_chars(value, characters) for characters in _COUNTED_CHAR_CLASSES],
        *[
            length(regexp_extract(side, "[0-9]+", 0))
            for side in (value, reverse(value))
        ],
        *[value.rlike(shape) for shape in _SHAPE_PATTERNS],
        _is_card_number(value),
        _is_ipv4_address(value),
    ]
    context_features = [
        before.rlike(r"(?:[\p{L}0-9]|[0-9][.:-])\z"),
        after.rlike(r"^(?:[\p{L}0-9]|[.:-][0-9])"),
        *[
            before.rlike(rf"(?iU)\b(?:{words})\b\W*(?:\w+\W*)?\z")
            for words in CONTEXT_KEYWORDS
        ],
    ]
    features = array(
        *[feature.cast("int") for feature in format_features + context_features]
    )
    return transform(features, lambda feature: least(feature, lit(N_BINS - 1)))


@dataclass(frozen=True)
class PiiModel:
    """Trees that score candidates, and the lowest probability at which each kind is selected."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """The threshold with the least cost, where a miss costs ``miss_cost`` false alarms.

    Among equally cheap ones, it is the nearest to the one that true probabilities would call for.
    """
    ideal = 1 / (1 + miss_cost)
    options = np.array(
        sorted([ideal, *np.arange(1, 100) / 100], key=lambda t: abs(t - ideal))
    )
    selected = scores >= options[:, None]
    costs = miss_cost * (labels & ~selected).sum(axis=1) + (~labels & selected).sum(
        axis=1
    )
    return float(options[costs.argmin()])


def fit_pii_model(
    annotated: DataFrame, max_candidates: int = 50_000, miss_cost: float = 2.0
) -> PiiModel:
    """Fit a model on rows of ``text`` and its personal ``spans`` (``start, end, kind``).

    A candidate is positive if it covers a span of its kind and little more. One that is only a part
    of a span teaches nothing, as masking it does no harm. At most ``max_candidates`` labelled
    candidates, chosen by hash, are collected. Those of three quarters of the texts fit the trees,
    and the others calibrate the thresholds. It is an error if the texts hold no candidate.
    """
    found = explode(find_all_matches(col("text"), CANDIDATE_RULES)).alias("found")
    candidates = annotated.select(xxhash64("text").alias("digest"), "spans", found)
    surplus = "(found.end - found.start) - (s.end - s.start)"
    covers = f"s.start >= found.start AND s.end <= found.end AND {surplus} <= {_MAX_EXTRA_CHARS}"
    is_part = f"s.start <= found.start AND s.end >= found.end AND {surplus} < 0"
    labelled = candidates.filter(f"exists(spans, s -> {is_part}) IS NOT TRUE").select(
        xxhash64("digest", "found").alias("lot"),
        col("found.kind"),
        candidate_features(col("found")),
        expr(f"exists(spans, s -> s.kind = found.kind AND {covers}) IS TRUE AS label"),
        expr("pmod(digest, 4) = 0"),
    )
    sample = labelled.orderBy("lot", "label").take(max_candidates)
    if not sample:
        raise ValueError("the annotated texts hold no candidate to learn from")
    _, kinds, rows, labels, held_out = map(np.array, zip(*sample))

    trees = fit_boosted_trees(rows[~held_out], labels[~held_out])
    scores, thresholds = trees.probabilities(rows), {}
    for kind in PII_KINDS:
        tested = held_out & (kinds == kind)
        thresholds[kind] = find_min_cost_threshold(
            scores[tested], labels[tested], miss_cost
        )
    return PiiModel(trees, thresholds)


def pii_spans(text: Column, model: PiiModel) -> Column:
    """The personal data in a text as ``start, end, kind, by_rule, score``, sorted by start.

    Matches of ``RULES`` are always reported. A candidate is added, with its probability as the
    score, if it reaches its kind's threshold and lies inside no other finding.
    """
    thresholds = create_map(
        *[lit(x) for entry in model.thresholds.items() for x in entry]
    )

    def scored(span: Column) -> Column:
        return as_finding(span, model.trees.probability(candidate_features(span)))

    def search(hinted: Column) -> Column:
        by_rule = transform(
            find_all_matches(hinted, RULES), lambda span: as_finding(span)
        )
        candidates = transform(find_all_matches(hinted, CANDIDATE_RULES), scored)
        selected = F.filter(
            candidates, lambda span: span["score"] >= thresholds[span["kind"]]
        )
        return merge_findings(by_rule, selected)

    return let(when(text.rlike(_ANY_HINT_PATTERN), text), search)


def _text_pii_spans(docs: DataFrame, model: PiiModel | None) -> Column:
    return pii_spans(
        col("text"),
        model or fit_pii_model(generate_synthetic_examples(docs.sparkSession)),
    )


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Add ``pii``, the ``pii_spans`` of each row's whole ``text``.

    Without a ``model``, one is fitted on made-up examples. A null or empty text has no spans, and
    one of any length is searched to its end. Equal candidates with equal scores go to the kind that
    sorts first. Rows are treated one by one, so repeated rows and null ids stay as they are, and no
    rows give no rows. Other columns are kept; one called ``pii`` is replaced.
    """
    return docs.withColumn("pii", _text_pii_spans(docs, model))


def mask_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """The same rows and columns, with a mark such as ``[EMAIL]`` for what ``find_pii`` finds."""
    return docs.withColumn(
        "text", mask_spans(col("text"), _text_pii_spans(docs, model))
    )
