"""All credentials and personal data in this file are synthetic test values."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, transform

from samefolk.llm import pii, queries, secret_scan
from samefolk.llm.boosting import fit_boosted_trees
from samefolk.llm.pii_examples import generate_synthetic_examples
from samefolk.llm.spans import as_finding, mask_spans
from tests.llm.corpus import (
    plan,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_rows


def extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(match):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return sum(terms) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"token PassWd api_key ſecret toKen = : \" ' AKIA Q7ZP2M4XW9LK3RT8 0123456789ab c9e1".split(),
    *"a@b.c _d@e.f @ . .org 1.2.3.4 255. 256. 007. 0. +1 +49 (017) 555-7713 - 😀 é".split(),
    *[
        "4111 1111 1111 1111",
        "4222222222222",
        "abcde",
        " ",
        " ",
        "\n",
        "token=",
        "0249.00.19.199",
    ],
]


@pytest.fixture(scope="module")
def texts(small_dir):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(1200)
    ]
    long_texts = [
        "7" * 6000,
        "1 " * 6000,
        "a@b" + ".c" * 6000,
        "é a@b.cd token=abcdef; " * 3000,
    ]
    return [
        None,
        "",
        *random_texts,
        *long_texts,
        *(row["text"] for row in read_rows(small_dir, "documents")),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_synthetic_examples(spark))


@pytest.mark.parametrize(
    "job, rules, by_start",
    [
        (queries.secret_report, SECRET_RULES, True),
        (queries.pii_report, PII_RULES, False),
    ],
)
def test_reports_match_reference_regexes(spark, tmp_path, texts, job, rules, by_start):
    report = job(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan(report))
    rows = sorted(report.collect())
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in rules.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match)
        ]
        spans = sorted(spans, key=lambda span: span[1]) if by_start else spans
        entries = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(entries).encode()).hexdigest()
        ), text
        assert Counter({kind: row[f"n_{kind}"] for kind in rules}) == Counter(
            s[0] for s in spans
        )
        assert set(entries) <= set(row.spans.split(","))


@pytest.mark.parametrize("stretch_chars", [7, 4096])
def test_incremental_entropy_matches_brute_force(spark, monkeypatch, stretch_chars):
    monkeypatch.setattr(secret_scan, "_STRETCH_CHARS", stretch_chars)
    rng, alphabet = random.Random(1), string.hexdigits
    runs = ["".join(rng.choices(alphabet[: 1 + n % 22], k=12 + n)) for n in range(60)]
    max_entropy = secret_scan.max_window_entropy(col("run"), alphabet, 12)
    for run, actual in (
        table(spark, zip(runs), "run string").select("run", max_entropy).collect()
    ):
        windows = [Counter(run[i : i + 12]).values() for i in range(len(run) - 11)]
        expected = max(
            -sum(n / 12 * math.log2(n / 12) for n in counts) for counts in windows
        )
        assert actual == pytest.approx(expected, abs=1e-9)


def masked_texts(spark, mask_fn, texts):
    docs = with_conflicting_columns(table(spark, enumerate(texts), "documents"))
    result = mask_fn(docs)
    assert result.columns == docs.columns
    return [row.text for row in sorted(result.collect())]


def test_masks_random_keys_but_not_benign_strings(spark):
    benign = [
        None,
        "",
        "Donaudampfschifffahrtsgesellschaft getQuickBrownFoxJumpsOver lazy_quartz/judge-my_vow",
        "3f2b8c1e-9d47-4a65-b0f3-7e1c5a9d2b68 90817263545362718093746 wJalrXUtnFEMI7K7MDEXAMPLEKEY",
        "https://en.wikipedia.org/wiki/World_War_II_in_1940s_Europe",
        generate_text(0, 5000),
    ]
    secrets = {
        "😀 ghx_u8Kq2LmZ7pR4vB9xT1nW6cY3 é": "😀 [ENTROPY] é",
        "your_u8Kq2LmZ7pR4vB9xT1nW6cY3 example_u8Kq2LmZ7pR4vB9xT1nW6cY3": "[ENTROPY] [ENTROPY]",
        "a1" * 40 + "u8Kq2LmZ7pR4vB9xT1nW" + "a1" * 40: "[ENTROPY]",
        "9233A8ECF7C5B09FE594D719B6B82BC4, JBSW3DPE7HPK2PXQMZ5T.": "[ENTROPY], [ENTROPY].",
        'token = "04dbebab91ab85687d33eeaaf9ac699e" stays': '[ASSIGN]" stays',
    }
    actual = masked_texts(spark, secret_scan.mask_secrets, [*benign, *secrets])
    assert actual == [*benign, *secrets.values()]


def test_masks_40_mb_text(spark):
    padding = "repeat('sömething plain 😀 ', 1000000 + int(id))"
    docs = spark.range(0, 1, 1, 1).selectExpr(
        "id", f"{padding} || 'token=abcdef ' || {padding} AS text"
    )
    spans = transform(
        secret_scan.RULES[0].matches(col("text")), lambda span: as_finding(span)
    )
    is_correct = mask_spans(col("text"), spans) == expr(
        f"{padding} || '[ASSIGN] ' || {padding}"
    )
    assert docs.select(is_correct).first()[0]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(char_class.alphabet, k=32))
        for char_class in secret_scan.CLASSES * 200
    ]
    masked = masked_texts(spark, secret_scan.mask_secrets, keys)
    assert masked.count("[ENTROPY]") >= 0.98 * len(keys)


def test_boosted_trees_learn_xor_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (1500, 4))
    labels = (features[:, 0] > 3) ^ (features[:, 2] > 5)
    trees = fit_boosted_trees(features[:1200], labels[:1200], n_trees=15, depth=3)
    expected = trees.probabilities(features[1200:])
    assert ((expected > 0.5) == labels[1200:]).mean() > 0.99
    held_out = table(
        spark, enumerate(features[1200:].tolist()), "id long, x array<int>"
    )
    actual = sorted(held_out.select("id", trees.probability(col("x"))).collect())
    assert [row[1] for row in actual] == pytest.approx(expected)


def test_threshold_minimizes_misclassification_cost():
    scores = np.array([0.05, 0.1, 0.15, 0.2, 0.9])
    labels = np.array([0, 1, 0, 0, 1], bool)
    assert 0.05 < pii.find_min_cost_threshold(scores, labels, miss_cost=3) <= 0.1
    assert pii.find_min_cost_threshold(scores, labels, miss_cost=1) == 0.5


def test_model_is_accurate_on_unseen_examples(spark, model):
    unseen = generate_synthetic_examples(spark, 120).join(
        generate_synthetic_examples(spark), "text", "left_anti"
    )
    rows = pii.find_pii(unseen, model).collect()
    findings_per_span = [
        [
            f
            for f in row.pii
            if f.kind == span.kind and f.start <= span.start < span.end <= f.end
        ]
        for row in rows
        for span in row.spans
    ]
    assert np.mean([bool(findings) for findings in findings_per_span]) >= 0.99
    assert (
        np.mean([any(f.by_rule for f in findings) for findings in findings_per_span])
        < 0.5
    )
    assert (
        np.mean([any(not f.by_rule for f in row.pii) for row in rows if not row.spans])
        <= 0.01
    )


# Formats excluded from the default model's training and calibration data.
HELD_OUT = (
    ("email", "~~_~~~~@~~~~~.co.uk|~~~~[at]~~~~~[dot]io", "|mail|send it to"),
    (
        "phone",
        "0#### ######|+81 #-####-####|(0#) #### ####|### ### ####",
        "|dial|cell|number:",
    ),
    ("card", "4### #### #### #|5###-####-####-####", "|mastercard|charged to"),
    ("ip", "2##.#.##.#|fd00:%%%%::%%:%", "|server|address"),
    ("iban", "NL## ^^^^ #### #### ##|BE##############", "|account"),
    ("birth", "#/#/19##|19##.0#.2#", "birthday|nacido el"),
    (
        None,
        "#.###############|###.######|17###########|16##############",
        "|equals|epoch",
    ),
    (
        None,
        "20##/0#/1#|#.#.##.###.#|###-###|##-######-##|## ### ### ###",
        "|item|sku|dated",
    ),
)


def test_model_generalizes_to_held_out_formats(spark, model):
    rows = pii.find_pii(
        generate_synthetic_examples(spark, 40, HELD_OUT), model
    ).collect()
    is_covered = [
        any(
            finding.start <= span.start and span.end <= finding.end
            for finding in row.pii
        )
        for row in rows
        for span in row.spans
    ]
    recall = np.mean(is_covered)
    precision = np.mean([bool(row.spans) for row in rows if row.pii])
    assert (recall, precision) == pytest.approx((0.91, 0.89), abs=0.03)


def test_pii_masking_depends_on_context(spark, model):
    expected = {
        None: None,
        "": "",
        "Jo was born on 1984-03-12.": "Jo was born on [BIRTH].",
        "We published 1984-03-12.": "We published 1984-03-12.",
        "my card 9807915762804491, 😀": "my card [CARD], 😀",
        "tracking number 9807915762804491": "tracking number 9807915762804491",
        "zoë.müller@post.example.org or jo [at] post [dot] org": "[EMAIL] or [EMAIL]",
        "call (202) 555-0147 from 10.1.2.3": "call [PHONE] from [IP]",
        "+1 (017) 555-7713 97.51.17.173 9807915762804491 x": "[PHONE] [IP] [CARD] x",
        "Version 2.0.1 of 1999-2004 at 12:30:45": "Version 2.0.1 of 1999-2004 at 12:30:45",
        "pi: 3.141592653589793 at 1718040000123456": "pi: 3.141592653589793 at 1718040000123456",
        "My number is 07700 900123": "My number is [PHONE]",
        "é a@b.cd " * 2000: "é [EMAIL] " * 2000,
    }
    actual = masked_texts(spark, lambda docs: pii.mask_pii(docs, model), expected)
    assert actual == list(expected.values())


def test_preserves_duplicate_rows_and_null_ids(spark, model):
    schema = "doc_id long, text string, pii int, secrets int"
    docs = table(spark, [(None, "a@b.cd token=abcdef")] * 2, schema)
    rows = secret_scan.scan_secrets(pii.find_pii(docs, model)).collect()
    assert [(row.pii[0].kind, row.secrets[0].kind) for row in rows] == [
        ("email", "assign")
    ] * 2
