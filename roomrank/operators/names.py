"""Name matching: accent folding and pairs of keys one edit apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _fold(s: pd.Series) -> pd.Series:
    def fold(v):
        if not isinstance(v, str):
            return v
        return "".join(ch for ch in unicodedata.normalize("NFKD", v) if not unicodedata.combining(ch))
    return s.map(fold)


def accent_fold(c: Column) -> Column:
    """NFKD decomposition with combining marks removed (Arrow-batched; Spark has no Unicode normalizer)."""
    return _fold(c)


def name_norm(c: Column | str) -> Column:
    """A lower-cased name without accents, extra spaces and spaces around it: equal for spellings of one name."""
    return F.regexp_replace(F.regexp_replace(accent_fold(F.lower(c)), r"(?U)\s+", " "), r"^ | $", "")


def one_edit_pairs(keys: DataFrame, part: str, name: str) -> DataFrame:
    """Pairs (key_a < key_b) of the same ``part`` whose Levenshtein distance is exactly 1.

    Exact and without all-pairs comparison: every key emits itself and each of
    its one-character deletions. Two keys are one edit apart exactly when one
    equals a deletion of the other (insertion or deletion), or both give the
    same string when the same position is deleted (substitution). Candidates
    meet in an equi-join on (part, variant), whose fan-out is the number of
    true near neighbours.
    """
    variants = keys.select(
        part, name,
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(0).alias("pos"), F.col(name).alias("v"))),
                F.expr(
                    f"filter(transform(sequence(1, greatest(char_length(`{name}`), 1)), "
                    f"i -> named_struct('pos', i, 'v', concat(substring(`{name}`, 1, i - 1), substring(`{name}`, i + 1)))), "
                    f"d -> d.pos <= char_length(`{name}`))"
                ),
            )
        ).alias("_d"),
    ).select(part, name, F.col("_d.pos").alias("pos"), F.col("_d.v").alias("v"))
    a = variants.select(part, F.col(name).alias("key_a"), F.col("pos").alias("pa"), "v")
    b = variants.select(part, F.col(name).alias("key_b"), F.col("pos").alias("pb"), "v")
    joined = a.join(b, [part, "v"]).filter(F.col("key_a") < F.col("key_b"))
    one_edit = ((F.col("pa") == 0) != (F.col("pb") == 0)) | ((F.col("pa") == F.col("pb")) & (F.col("pa") > 0))
    return joined.filter(one_edit).select(part, "key_a", "key_b").distinct()
