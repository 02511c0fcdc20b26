"""Fixed-width encodings of names, the inputs of the lookup networks.

A name is padded on the right with spaces, or cut, to `width` characters
(20 by default).  `codes` gives each character's Unicode code point;
`bits` gives the 7 low bits of each code (codes above 127 become 127),
most significant first, as +1.0 or -1.0.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 20
BITS_PER_CHAR = 7


def encoded_form(c: Column, width: int = WIDTH) -> Column:
    """The name as the network sees it: padded with spaces or cut to `width` characters."""
    return F.rpad(c, width, " ")


def codes(c: Column, width: int = WIDTH) -> Column:
    """array<int> of the `width` code points of the padded name."""
    form = encoded_form(c, width)
    return F.transform(F.sequence(F.lit(1), F.lit(width)),
                       lambda i: F.ascii(F.substring(form, i, 1)))


def code_columns(c: Column, width: int = WIDTH) -> list[Column]:
    """The same codes as `width` separate double columns, for unrolled arithmetic."""
    form = encoded_form(c, width)
    return [F.ascii(F.substring(form, i + 1, 1)).cast("double") for i in range(width)]


def bits_of_codes(code_array: Column) -> Column:
    """array<double> of 7 signed bits per code, most significant first."""
    def char_bits(code):
        clamped = F.least(code, F.lit(127))
        return F.array(*[F.when(F.shiftright(clamped, k).bitwiseAND(1) == 1, F.lit(1.0))
                         .otherwise(F.lit(-1.0)) for k in range(BITS_PER_CHAR - 1, -1, -1)])
    return F.flatten(F.transform(code_array, char_bits))


def bits(c: Column, width: int = WIDTH) -> Column:
    return bits_of_codes(codes(c, width))


def bits_of_forms(forms: Iterable[str], width: int = WIDTH) -> np.ndarray:
    """The same bits for names that are already padded or cut to `width`, one row each."""
    codes = np.frombuffer("".join(forms).encode("utf-32-le"), "<u4").reshape(-1, width, 1)
    places = np.arange(BITS_PER_CHAR - 1, -1, -1, dtype=np.uint32)
    return (np.minimum(codes, 127) >> places & 1).reshape(-1, width * BITS_PER_CHAR) * 2.0 - 1.0
