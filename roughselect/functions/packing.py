"""Bit-pack an array of small integer codes into 64-bit words."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roughselect.functions.arrays import evaluate_once
from roughselect.functions.literals import nested_literal

_WORD_BITS = 63
# Unroll up to this many features for codegen. Above that, use a lambda to limit the code size.
_MAX_UNROLLED_FEATURES = 32


class BitField(NamedTuple):
    """A feature's field in a word: ``mask`` selects its code's low bits, stored at ``shift``."""

    feature: int
    mask: int
    shift: int


def plan_bit_layout(code_ranges: Sequence[tuple[int, int]]) -> list[list[BitField]]:
    """Return the bit fields of each word, given the minimum and maximum code of each feature.

    The low bits are enough to distinguish codes in a contiguous range, including negative ones.
    Codes that need all 64 bits get a dedicated word.
    """
    layout: list[list[BitField]] = [[]]
    used_bits = 0
    for feature, (min_code, max_code) in enumerate(code_ranges):
        n_bits = (max_code - min_code).bit_length()
        if used_bits and used_bits + n_bits > _WORD_BITS:
            layout.append([])
            used_bits = 0
        layout[-1].append(
            BitField(feature, 2**n_bits - 1 if n_bits <= _WORD_BITS else -1, used_bits)
        )
        used_bits += n_bits
    return layout


def pack_codes(codes_col: str, layout: Sequence[Sequence[BitField]]) -> Column:
    """Pack ``codes_col`` into an array of words using a layout from :func:`plan_bit_layout`."""
    if sum(map(len, layout)) <= _MAX_UNROLLED_FEATURES:
        terms = [
            [f"shiftleft({codes_col}[{f}] & {m}L, {s})" for f, m, s in word]
            for word in layout
        ]
        return F.array(*(F.expr(" | ".join(word) or "0L") for word in terms))

    def pack_words(codes: Column) -> Column:
        def pack_field(acc: Column, field: Column) -> Column:
            bits = codes[field["feature"]].bitwiseAND(field["mask"])
            return acc.bitwiseOR(F.call_function("shiftleft", bits, field["shift"]))

        fields = [[field._asdict() for field in word] for word in layout]
        layout_lit = nested_literal(
            fields, "array<array<struct<feature:int,mask:bigint,shift:int>>>"
        )
        return F.transform(
            layout_lit,
            lambda word: F.aggregate(word, F.lit(0).cast("long"), pack_field),
        )

    return evaluate_once(F.col(codes_col), pack_words)
