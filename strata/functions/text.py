"""String cleaning and folding expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def clean(col: Column) -> Column:
    """Trim leading and trailing U+0020 spaces only; an empty result becomes NULL."""
    trimmed = F.trim(col, F.lit(" "))
    return F.when(trimmed != F.lit(""), trimmed)


def clean_strings(df: DataFrame) -> DataFrame:
    """Apply :func:`clean` to every top-level string column in one projection."""
    cols = [
        clean(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def fold(col: Column) -> Column:
    """Lower-case, fold the Norwegian letters, keep only Unicode letters and digits.

    æ becomes ae, ø becomes o, å becomes a (precomposed only); every other character that is
    not a letter or number, combining marks included, is removed.
    """
    lowered = F.lower(col)
    lowered = F.replace(lowered, F.lit("æ"), F.lit("ae"))
    lowered = F.translate(lowered, "øå", "oa")
    return F.regexp_replace(lowered, r"[^\p{L}\p{N}]", "")


def code(col: Column) -> Column:
    """A code value compared case-insensitively: cleaned and lower-cased."""
    return F.lower(clean(col))


def title_case(col: Column) -> Column:
    """Spark's ``initcap``: capitalises after spaces only, not after hyphens."""
    return F.initcap(col)


def padded_code(prefix: str, number: Column, width: int) -> Column:
    """``prefix`` plus ``number`` zero-padded to ``width`` digits (``ST-00000042``).

    ``format_string`` keeps longer numbers whole, unlike ``lpad`` which truncates them.
    """
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))
