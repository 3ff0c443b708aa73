"""Dictionary-free tokenization of mixed Chinese and Latin text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN = r"\p{IsHan}"
OTHER_LETTER_OR_DIGIT = r"[\p{L}\p{N}&&[^\p{IsHan}]]"


def script_runs(text: Column) -> Column:
    """Extract lowercase runs of Han characters and runs of other letters and digits, in order."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(f"{HAN}+|{OTHER_LETTER_OR_DIGIT}+"), 0
    )


def normal_phrase(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric tokens of any script, joined by single spaces."""
    return F.array_join(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), " "
    )
