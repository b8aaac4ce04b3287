"""Systematic sampling within groups."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skarv.operators.ranking import group_row_number


def sampling_step(ratio: float) -> int:
    """Keep one row in ``int(1 / ratio)``."""
    return int(Fraction(1) / Fraction(str(ratio)))


def systematic_sample(df: DataFrame, by: Sequence[str], order: Sequence[str],
                      ratio: float = 0.01, start: int = 7, out: str = "row_in_group") -> DataFrame:
    """Per group, number rows 1, 2, ... in ``order`` and keep rows start, start+step, ...

    Numbering splits hot groups across tasks (see ``group_row_number``), so
    a career holding a third of the rows is sampled in parallel.
    """
    step = sampling_step(ratio)
    numbered = group_row_number(df, list(by), list(order), out)
    r = F.col(out)
    return numbered.where((r >= F.lit(start)) & (F.pmod(r - F.lit(start), F.lit(step)) == 0))
