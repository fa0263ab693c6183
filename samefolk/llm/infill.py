"""Build and invert fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using piece tables.

A text starts as a single piece over its own buffer. It is split into prefix, middle and suffix,
three pieces over a sentinel buffer are appended, and the six are permuted according to the FIM
format. To restore the text, the example is split at its sentinels and the permutation is inverted.
All operations are row-local, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    exists,
    least,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from samefolk.llm import piece_table
from samefolk.llm.spans import let

PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
FIM_FORMATS = {
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}
PLAIN_FORMAT = "plain"


def _select_by_format(
    fim_format: Column, build_case: Callable[[tuple[int, ...]], Column], default: Column
) -> Column:
    cases = [
        when(fim_format == name, build_case(order))
        for name, order in FIM_FORMATS.items()
    ]
    return coalesce(*cases, default)


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the texts, using SPM (suffix first) for ``spm_percent`` of those.

    ``sentinels`` mark the prefix, middle and suffix. All randomness derives from ``seed`` and the
    document id, so reruns are deterministic. Change the seed to get new split points for each epoch.
    """

    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("both percentages must lie between 0 and 100")
        is_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        suffix_pairs = [
            (a[i:], b)
            for a, b in product(self.sentinels, repeat=2)
            for i in range(1, len(a))
        ]
        if (
            len(self.sentinels) != 3
            or is_nested
            or any(b.startswith(suffix) for suffix, b in suffix_pairs)
        ):
            raise ValueError(
                f"give three sentinels that can't overlap, unlike {self.sentinels}"
            )

    def buffers(self, text: Column | str) -> tuple[Column, Column]:
        """Return the piece table's buffers: the text (empty if null) and the joined sentinels."""
        return coalesce(text, lit("")), lit("".join(self.sentinels))

    def _plan(self, doc_id: Column, text: Column) -> Column:
        """Return a struct of the format and the text, prefix and middle lengths in code points."""

        def sample_plan(digest: Column, n: Column) -> Column:
            random_ints = [
                conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
            ]
            has_sentinel = exists(
                lit(list(self.sentinels)), lambda sentinel: text.contains(sentinel)
            )
            use_fim = (n > 0) & (random_ints[2] % 100 < self.percent) & ~has_sentinel
            fim_format = when(random_ints[3] % 100 < self.spm_percent, "spm").otherwise(
                "psm"
            )
            split_a = random_ints[0] % (n + 1)
            split_b = random_ints[1] % (n + 1)
            fim_plan = build_struct(
                n, fim_format, least(split_a, split_b), F.abs(split_a - split_b)
            )
            return when(use_fim, fim_plan).otherwise(
                build_struct(n, lit(PLAIN_FORMAT), lit(None), lit(None))
            )

        def build_struct(*values: Column) -> Column:
            names = "n", "form", "prefix_chars", "middle_chars"
            return struct(*[value.alias(name) for name, value in zip(names, values)])

        digest = sha2(concat(lit(f"{self.seed}:"), doc_id.cast("string")), 256)
        return let(
            digest,
            lambda d: let(length(text).cast("long"), lambda n: sample_plan(d, n)),
        )

    def _pieces(self, text: Column, plan: Column) -> Column:
        def count_bytes(char_offset: Column, n_chars: Column) -> Column:
            return octet_length(substring(text, char_offset + 1, n_chars))

        def split_text(sizes: Column) -> Column:
            return piece_table.split(
                piece_table.split(unsplit, PREFIX, sizes[0]), MIDDLE, sizes[1]
            )

        unsplit = piece_table.whole(text)
        prefix_chars = plan["prefix_chars"]
        middle_chars = plan["middle_chars"]
        text_pieces = let(
            array(
                count_bytes(lit(0), prefix_chars),
                count_bytes(prefix_chars, middle_chars),
            ),
            split_text,
        )
        sizes = [len(sentinel.encode()) for sentinel in self.sentinels]
        sentinel_pieces = [
            piece_table.piece(1, offset, n)
            for offset, n in zip(accumulate(sizes, initial=0), sizes)
        ]
        pieces = concat(text_pieces, array(*sentinel_pieces))
        return _select_by_format(
            plan["form"],
            lambda order: piece_table.permute(pieces, lit(list(order))),
            unsplit,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add ``n, form, prefix_chars, middle_chars, pieces`` and the rendered ``output``.

        The two split points fall anywhere from 0 to ``n`` code points. If they are equal, the
        middle is empty. A text stays ``plain`` (unsplit) if it is empty, contains a sentinel or has
        a null ``doc_id``. Null text is treated as empty, and long texts are not chunked first. Rows
        are processed independently, so duplicate rows give duplicate examples, and empty input
        gives empty output. Other columns are preserved unless an added column has the same name.
        """
        text, sentinel_buffer = self.buffers("row.text")
        df = docs.select(struct("*").alias("row"))
        df = df.withColumn("plan", self._plan(col("row.doc_id"), text))
        df = df.withColumn("pieces", self._pieces(text, col("plan")))
        added_cols = {
            name: col("plan")[name] for name in df.schema["plan"].dataType.names
        }
        added_cols["pieces"] = col("pieces")
        added_cols["output"] = piece_table.render(col("pieces"), text, sentinel_buffer)
        passthrough_cols = {
            name: col("row")[name]
            for name in docs.columns
            if name.lower() not in added_cols
        }
        return df.select(
            *[
                value.alias(name)
                for name, value in (passthrough_cols | added_cols).items()
            ]
        )

    def restored_pieces(self, output: Column, fim_format: Column) -> Column:
        """Return the original text's piece table, with the example's ``output`` as its only buffer."""
        unsplit = piece_table.whole(output)

        def invert_format(order: tuple[int, ...]) -> Column:
            sentinels = [self.sentinels[role - PREFIX_MARK] for role in order[::2]]

            def split_at_sentinels(starts: Column) -> Column:
                pieces = piece_table.split(unsplit, 0, starts[0])
                pieces = piece_table.split(pieces, 1, starts[1] - starts[0])
                for i, sentinel in enumerate(sentinels):
                    pieces = piece_table.split(pieces, 2 * i, len(sentinel.encode()))
                return pieces

            starts = [
                octet_length(substring_index(output, sentinel, 1))
                for sentinel in sentinels[1:]
            ]
            text_order = piece_table.invert_permutation(order)[:PREFIX_MARK]
            return piece_table.permute(
                let(array(*starts), split_at_sentinels), lit(text_order)
            )

        return _select_by_format(fim_format, invert_format, unsplit)

    def restore(self, examples: DataFrame) -> DataFrame:
        """Reconstruct ``text`` from ``output`` and ``form``. A null ``form`` is treated as plain."""
        output = coalesce("output", lit(""))
        pieces = self.restored_pieces(output, col("form"))
        return examples.withColumn("text", piece_table.render(pieces, output))
