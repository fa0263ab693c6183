"""Synthetic annotated sentences for training the PII model when no labelled data is available.

Every value is generated from a template. Hard negatives share templates with PII values wherever
their real-world formats overlap, so the model must learn to disambiguate by the preceding context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samefolk.runtime.frames import cross_join_params

# PII kind (None for a hard negative), templates, and context keywords that may precede the value.
# Placeholders: # is a digit, % a hex digit, ~ a lowercase letter and ^ an uppercase letter.
TEMPLATE_FAMILIES = (
    (
        "email",
        "~~~~~.~~~~@~~~~~~.com|~~~##@~~~~#.~~~~~~~.org|é~~~ü~.##@~~~~~.de|^^^^.##@^^^^^.COM"
        "|~~~~~ [at] ~~~~~ [dot] net|~~~~~~(at)~~~~.fr|~~~~~~~~~~ñ~~~~.##@~~~~#.~~~~~~~.com",
        "||write to|email:|contact",
    ),
    (
        "phone",
        "+1 (###) ###-####|(###) ###-####|###-###-####|###.###.####|+44 ## #### ####"
        "|+49 ### #######|0# ## ## ## ##|+33 # ## ## ## ##|+###########",
        "||call|phone:|tel.|mobile|fax",
    ),
    (
        "phone",
        "0## #### ####|0### ### ###|0##########",
        "|my number is|ring|reach me at|text|call",
    ),
    (
        "phone",
        "##########|###-####|0### #######",
        "call|phone:|tel.|mobile|Telefon|teléfono",
    ),
    (
        "card",
        "################|#### #### #### ####|####-####-####-####|3### ###### #####",
        "||card|visa|paid with card no.|Karte|carte",
    ),
    ("ip", "1##.1#.#.1##|##.1##.##.##|1##.1##.1##.1##", "||host|ip|logged in from"),
    ("ip", "2001:%%%:%%%%:%%:%%%%:%%%:%%%%:%%%%|fe80::%%%%:%%%:%%%%:%%%%", "||host|ip"),
    ("ssn", "###-##-####", "||ssn|social security number"),
    ("ssn", "### ## ####|#########", "ssn|SSN:|social security number"),
    (
        "iban",
        "DE## #### #### #### #### ##|GB##^^^^##############|ES" + "#" * 22,
        "|iban",
    ),
    (
        "birth",
        "19##-0#-1#|2#/0#/19##|1#.0#.200#",
        "born on|date of birth:|DOB|geboren am|né le",
    ),
    (
        None,
        "19##-0#-1#|20##-1#-2#|2#/0#/19##|1#.0#.200#",
        "||on|published|updated|since",
    ),
    (
        None,
        "################|####-####-####-####|###-###-####|###-##-####",
        "order|invoice no.|tracking number|serial|ref.|part|ticket",
    ),
    (
        None,
        "#######|########|#########|##########|############|#############",
        "||order|total|id",
    ),
    (
        None,
        "##.############|0.###########|1" + "#" * 15 + "|1" + "#" * 18,
        "||is|at|timestamp",
    ),
    (None, "978-#-####-####-#|978##########|#-###-#####-#", "|ISBN|isbn:"),
    (
        None,
        "#.#.#|#.##.#|#.#.####.###|##.#.#####.#|#.#.#.#.#",
        "||version|release|build|section",
    ),
    (
        None,
        "#.###.###|## ### ###|#######.##|#.########|19##-20##|## ## ## ##",
        "||total|about|EUR",
    ),
    (None, "1#:##:##|#:#:#|~~~::~~~~|20##-0#-1# 1#:##:##", "||at|time"),
    (None, "~~~~~@#.#.#|~~~~@#x.png|~~~~~@latest|~~@##", "||install|see"),
    (None, "%" * 40 + "|^^^^##^^#^^^#^^^^#^^|~~################", "|key"),
)
_PREFIXES = (
    "",
    "and then",
    "It was the",
    "Das ist der",
    "pour les",
    "que se",
    "See below.\n",
    "|",
)
_SUFFIXES = (
    "",
    ".",
    ", and so on",
    " of the rest",
    "\nNext",
    "!",
    " 12 more",
    " und die",
    ")",
)


def _random_choice_sql(choices: str, salt: int) -> str:
    return f"{choices}[int(pmod(xxhash64(seed, {salt}), size({choices})))]"


def generate_synthetic_examples(
    spark: SparkSession,
    rows_per_template: int = 80,
    families: Sequence[tuple] = TEMPLATE_FAMILIES,
) -> DataFrame:
    """Generate deterministic rows of ``text`` with PII ``spans`` (``start, end, kind``)."""
    templates = [
        (kind, template, keywords.split("|"), _PREFIXES, _SUFFIXES)
        for kind, family, keywords in families
        for template in family.split("|")
    ]
    array_fields = ", ".join(
        f"{name} array<string>" for name in ("cues", "openings", "closings")
    )
    schema = f"kind string, layout string, {array_fields}"
    df = cross_join_params(spark.range(0, rows_per_template, 1, 4), templates, schema)
    value = """array_join(transform(split(layout, ''), (mark, i) -> CASE mark
        WHEN '#' THEN string(pmod(xxhash64(seed, i), 10))
        WHEN '%' THEN lower(hex(pmod(xxhash64(seed, i), 16)))
        WHEN '~' THEN char(ascii('a') + pmod(xxhash64(seed, i), 26))
        WHEN '^' THEN char(ascii('A') + pmod(xxhash64(seed, i), 26))
        ELSE mark END), '')"""
    context = f"array_remove(array({_random_choice_sql('openings', -1)}, {_random_choice_sql('cues', -2)}), '')"
    df = df.selectExpr("*", "xxhash64(id, kind, layout) AS seed").selectExpr(
        "kind",
        f"concat_ws(' ', {context}, '') AS opening",
        f"{value} AS value",
        f"{_random_choice_sql('closings', -3)} AS closing",
    )
    span = (
        "struct(length(opening) AS start, length(opening) + length(value) AS end, kind)"
    )
    return df.selectExpr(
        "concat(opening, value, closing) AS text",
        f"filter(array({span}), span -> span.kind IS NOT NULL) AS spans",
    )
