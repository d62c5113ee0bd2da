"""Column expressions that render alert messages.

Everything is a built-in expression, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Capital letters and the regional indicator symbols U+1F1E6..U+1F1FF that
# stand for them; two of them in a row render as a country flag.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_REGIONAL_INDICATORS = "".join(chr(0x1F1E6 + i) for i in range(26))

# The four alert sentences, first match wins. {place} is the flag, a space,
# then the hashtag; {V} and {T} are value and total with comma grouping.
FIRST_ONE = "First case reported in {place}."
ONE_MORE = "A new case reported today in {place}. Raises total to {T}."
FIRST_MANY = "First {V} cases reported in {place}."
MANY_MORE = "{V} new cases reported today in {place}. Raises total to {T}."


def letters_key(name: Column) -> Column:
    """The name lower-cased with only Unicode letters kept."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}]", "")


def hashtag(name: Column) -> Column:
    """``#`` plus the letters-only lower-cased name; the name itself if it has no letters."""
    key = letters_key(name)
    return F.when(key != "", F.concat(F.lit("#"), key)).otherwise(name)


def flag_emoji(iso2: Column) -> Column:
    """Two-letter country code to its flag; empty text when there is no code."""
    return F.coalesce(F.translate(iso2, _LETTERS, _REGIONAL_INDICATORS), F.lit(""))


def thousands(n: Column) -> Column:
    """Whole number with ``,`` between groups of three digits, no decimals."""
    return F.format_number(n.cast("long"), 0)


def truncate_count(x: Column) -> Column:
    """Truncate a decimal toward zero into a whole count (2.9 -> 2, -2.9 -> -2)."""
    return x.cast("long")


def _fill(template: str, place: Column, value_text: Column, total_text: Column) -> Column:
    parts: list[Column] = []
    rest = template
    fields = {"{place}": place, "{V}": value_text, "{T}": total_text}
    while rest:
        hits = [(rest.find(k), k) for k in fields if rest.find(k) >= 0]
        if not hits:
            parts.append(F.lit(rest))
            break
        pos, key = min(hits)
        if pos:
            parts.append(F.lit(rest[:pos]))
        parts.append(fields[key])
        rest = rest[pos + len(key):]
    return F.concat(*parts)


def alert_kind(value: Column, total: Column) -> Column:
    """Which of the four sentences applies to a whole value and total."""
    return (
        F.when((value == 1) & (total == 1), F.lit("first_one"))
        .when(value == 1, F.lit("one_more"))
        .when(value == total, F.lit("first_many"))
        .otherwise(F.lit("many_more"))
    )


def alert_sentence(value: Column, total: Column, flag: Column, tag: Column) -> Column:
    """Fill the sentence chosen by ``alert_kind`` for whole ``value`` and ``total``."""
    place = F.concat(flag, F.lit(" "), tag)
    v, t = thousands(value), thousands(total)
    kind = alert_kind(value, total)
    return (
        F.when(kind == "first_one", _fill(FIRST_ONE, place, v, t))
        .when(kind == "one_more", _fill(ONE_MORE, place, v, t))
        .when(kind == "first_many", _fill(FIRST_MANY, place, v, t))
        .otherwise(_fill(MANY_MORE, place, v, t))
    )


def status_envelope(sentence: Column, header: Column, footer: Column) -> Column:
    """Header, sentence and footer separated by blank lines.

    A null header or footer is left out with its separator; an empty one stays.
    """
    return F.concat_ws("\n\n", header, sentence, footer)


def webhook_payload(status: Column) -> Column:
    """JSON body of a chat webhook: one member ``text`` holding the status."""
    return F.to_json(F.struct(status.alias("text")))
