"""Finding credentials in documents through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams
that any match must contain. The index lists, for every trigram used by some
rule, the documents that have it; intersecting those lists leaves the
candidates, and only they are searched with the expression itself. A rule
without a mandatory trigram is searched in every document.

Spans are counted in code points, the end exclusive. Matches of one rule are
leftmost and don't overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds matches; those whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Sets of alternative strings larger than this are cut into shorter requirements.
MOST_STRINGS = 40


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What any match contains: of every set in the list, all trigrams of at least one member.

    Trigrams are in lower case. An empty list means that nothing is mandatory.
    """
    found: list[set[frozenset[str]]] = []

    def require(strings: set[str]) -> None:
        if strings and min(map(len, strings)) >= 3:
            found.append({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings})

    def read(items) -> set[str] | None:
        """All strings that the items can match, or None if there are too many; then their own requirements are noted."""
        run = {""}
        exact = True
        for kind, value in items:
            if kind is op.LITERAL:
                options = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                options = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                options = read(value[3])
            elif kind is op.BRANCH:
                before = len(found)
                branches = [read(b) for b in value[1]]
                options = None if None in branches else set().union(*branches)
                del found[before:]  # what one branch requires, another may not
            elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
                before = len(found)
                options = read(value[2])
                options = None if options is None else options | {""}
                del found[before:]
            elif kind is op.MAX_REPEAT and value[0] >= 1 and (once := read(value[2])) is not None and len(once) == 1 and value[0] == value[1]:
                options = {next(iter(once)) * value[0]}
            else:
                options = None
            if options is None or len(run) * len(options) > MOST_STRINGS:
                require(run)
                exact = False
                run = {""} if options is None else options
            else:
                run = {a + b for a in run for b in options}
        if exact:
            return run
        require(run)
        return None

    whole = read(_parser.parse(pattern))
    if whole is not None:
        require(whole)
    return found


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (trigram, doc_id) for each given trigram that a document contains in any letter case."""
    low = F.lower("text")
    has = F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams])
    return docs.select("doc_id", F.explode(F.array_compact(has)).alias("trigram"))


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, kinds): documents that satisfy the trigram query of at least one of the rules, and which."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    needed = sorted({t for q in queries.values() for options in q for grams in options for t in grams})
    place = {t: i for i, t in enumerate(needed)}
    # Each document's postings meet as flags, so the intersection needs no lists.
    flags = [F.max(F.col("trigram") == t).alias(f"t{i}") for t, i in place.items()]

    def satisfied(query: list[set[frozenset[str]]]) -> Column:
        every = [
            reduce(Column.__or__, [reduce(Column.__and__, [F.col(f"t{place[t]}") for t in sorted(grams)]) for grams in sorted(options, key=sorted)])
            for options in query
        ]
        return reduce(Column.__and__, every)

    kinds = F.array_compact(F.array(*[F.when(satisfied(q), F.lit(kind)) for kind, q in queries.items()]))
    return postings(docs, needed).groupBy("doc_id").agg(*flags).select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, place: int) -> Column:
    """Array of (start, place, kind, end) of the rule's matches in a text."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    between = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(found.alias("found"), kept.alias("kept"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"))
    empty = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.char_length(piece["between"])
        end = start + F.char_length(piece["found"])
        more = F.when(F.char_length(piece["kept"]) >= rule.least, F.array(span(start, end))).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(so_far["spans"], more).alias("spans"))

    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]
    # A cheap test first: few texts have a long enough match.
    return F.when(F.rlike(text, F.lit(quick_test(rule))), walked).otherwise(empty)


def quick_test(rule: Rule) -> str:
    """A pattern that finds something wherever the rule keeps a match."""
    return f"{rule.pattern[:-1]}{{{rule.least},}}" if rule.pattern.endswith("]+") and rule.pattern.startswith("[") else rule.pattern


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """(doc_id, spans) for every row; spans are (start, place, kind, end) by start, then by place of the rule.

    ``docs`` needs doc_id and text; other columns are left out. Null and empty
    texts have no spans; rows that share an id, or have none, are searched each
    for itself; an empty table gives an empty result. Searching through the
    index finds the same spans as searching every text with every rule.
    """
    docs = docs.select("doc_id", "text")
    queried = [r for r in rules if trigram_query(r.pattern)]
    if queried:
        found = candidates(docs, queried).withColumnRenamed("doc_id", "_id")
        docs = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int>>")
    matches = [
        F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r, i)) if r in queried else spans(F.col("text"), r, i)
        for i, r in enumerate(rules)
    ]
    return docs.select("doc_id", F.array_sort(F.concat(none, *[F.coalesce(m, none) for m in matches])).alias("spans"))


def span_text(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
