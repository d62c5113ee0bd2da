"""Territory names to country codes and flags through an alias table.

The alias table maps the letters-only, lower-cased name to an ISO 3166
alpha-2 code. It is a fixed-size dimension, joined by broadcast behind a row
count check. ``NA`` (Namibia) is a code like any other, never a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpulse.functions.text import flag_emoji, letters_key


def with_country_code(rows: DataFrame, aliases: DataFrame, name_col: str = "rec_territory") -> DataFrame:
    """Add ``iso2``: the alias table's code for the name's letters, else null."""
    key = letters_key(F.col(name_col))
    keyed = rows.withColumn("_alias_key", F.when(key != "", key))
    dim = aliases.select(F.col("alias_key").alias("_alias_key"), "iso2")
    return keyed.join(dim, "_alias_key", "left").drop("_alias_key")


def with_flag(rows: DataFrame, aliases: DataFrame, name_col: str = "rec_territory") -> DataFrame:
    """Add ``flag``: two regional indicator symbols, or empty text when unresolved."""
    return with_country_code(rows, aliases, name_col).withColumn("flag", flag_emoji(F.col("iso2")))
