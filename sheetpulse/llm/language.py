"""Language identification by cross-parsing.

A text is cut, from left to right, into the longest phrases that occur in
labelled text of a language; a suffix automaton of that text finds each phrase
in one walk. The fewer phrases, weighted by what it costs to point at one
(the logarithm of the labelled text's length), the better the language fits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpulse.llm.text_arrays import code_points, lower_letters, slices

#: Labelled texts per language and characters of each that the automata are built from.
SAMPLE_TEXTS = 48
SAMPLE_CHARS = 1000
#: Pieces that a longer text is sampled in, spread evenly from its first letter to its last.
SAMPLE_PIECES = 8
#: Distinct letters told apart; rarer ones count as one unknown letter.
MOST_LETTERS = 4000
#: Texts are parsed in blocks of this many characters, all blocks side by side.
BLOCK = 256
PAD, GAP, UNKNOWN = 0, 1, 2
UNDETERMINED = "und"


def spread_sample(text: Column) -> Column:
    """The words of a text, or SAMPLE_PIECES equal pieces from all over it if they have more than SAMPLE_CHARS characters."""
    words = F.trim(F.regexp_replace(text, r"\P{L}+", " "))
    size = SAMPLE_CHARS // SAMPLE_PIECES
    starts = [F.floor((F.length(words) - size) * k / (SAMPLE_PIECES - 1)).cast("int") + 1 for k in range(SAMPLE_PIECES)]
    return F.when(F.length(words) <= SAMPLE_CHARS, words).otherwise(F.concat_ws(" ", *[F.substring(words, at, F.lit(size)) for at in starts]))


def sample_texts(docs: DataFrame, seed: int = 1) -> dict[str, str]:
    """Per non-null ``lang``, text of up to SAMPLE_TEXTS of its documents with letters, chosen by hash.

    A language without any such document is left out.
    """
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64(F.lit(seed), "text").alias("order"))
    # The smallest hash in each of SAMPLE_TEXTS slots: one small row per slot, whatever a language's size.
    slots = docs.groupBy("lang", F.pmod("order", F.lit(SAMPLE_TEXTS)).alias("slot")).agg(F.min("order").alias("order"))
    chosen = slots.select("order").distinct().collect()
    rows = (
        docs.filter(F.col("order").isin([r[0] for r in chosen]))
        .select("lang", spread_sample(F.col("text")).alias("text")).distinct().collect()
    ) if chosen else []
    samples: dict[str, list[str]] = {}
    for lang, text in sorted(map(tuple, rows)):
        samples.setdefault(lang, []).append(text)
    return {lang: " ".join(texts) for lang, texts in samples.items()}


def letters_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one 0 between words, and where each text begins."""
    flat, begin = code_points(texts)
    flat = lower_letters()[flat]
    keep = flat != 0
    keep[1:] |= flat[:-1] != 0
    kept = np.flatnonzero(keep)
    return flat[kept], np.searchsorted(kept, begin)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
        last = new
    return step


def phrase_table(codes: list[int], width: int) -> np.ndarray:
    """Flat table: at row + character, twice the next row, plus 1 if a new phrase begins with the character."""
    steps = suffix_automaton(codes)
    first = np.zeros(width, np.int64)
    for c, state in steps[0].items():
        first[c] = state * width
    table = np.tile(first * 2 + 1, (len(steps), 1))
    table[:, PAD] = np.arange(len(steps)) * width * 2
    for state, step in enumerate(steps[1:], 1):
        for c, to in step.items():
            table[state, c] = to * width * 2
    return table.ravel().astype(np.int32 if len(steps) * width < 2**30 else np.int64)


class Parser:
    """Automata of all languages over one alphabet."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        texts = [letters_of([text])[0] for _, text in samples]
        letters, counts = np.unique(np.concatenate([t[t > 0] for t in texts] or [np.zeros(0, np.uint32)]), return_counts=True)
        letters = letters[np.argsort(-counts, kind="stable")][:MOST_LETTERS]
        self.code = np.full(0x110000, UNKNOWN, np.uint16)
        self.code[letters] = np.arange(len(letters)) + UNKNOWN + 1
        self.code[0] = GAP
        width = len(letters) + UNKNOWN + 1
        self.tables = [phrase_table([c for c in self.code[t].tolist() if c != UNKNOWN], width) for t in texts]
        # Pointing at a phrase costs no less than naming one of all letters, or else a few words of a language would explain any text.
        self.cost = np.array([np.log(max(len(t), len(letters)) + 2) for t in texts])

    def phrases(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Number of phrases of each text (rows) in each language, and its number of letters."""
        flat, begin = letters_of(texts)
        lengths = np.diff(begin)
        blocks = -(-lengths // BLOCK)
        ends = np.cumsum(blocks)
        padded = np.zeros(int(blocks.sum()) * BLOCK, np.uint16)
        padded[np.arange(len(flat)) + np.repeat((ends - blocks) * BLOCK - begin[:-1], lengths)] = self.code[flat]
        steps = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
        letters = np.concatenate([[0], np.cumsum(flat > 0)])
        out = np.zeros((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(steps.shape[1], table.dtype)
            count = np.zeros(steps.shape[1], np.int32)
            for c in steps:
                state = table[(state >> 1) + c]
                count += state & 1
            total = np.concatenate([[0], np.cumsum(count)])
            out[:, k] = total[ends] - total[ends - blocks]
        return out, letters[begin[1:]] - letters[begin[:-1]]

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its share of the evidence, 0 to 1."""
        phrases, letters = self.phrases(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        cost = phrases * self.cost
        best = cost.argmin(1)
        share = 1 / np.exp(np.maximum(cost.min(1, keepdims=True) - cost, -700)).sum(1)
        known = letters > 0
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, share, 0.0)


@lru_cache(2)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def language_of(samples: dict[str, str]) -> Column:
    """A struct (lang_pred, score) of the column ``text``, by the samples of each language.

    Null texts and texts without a letter are ``und`` with score 0; so is
    everything if there are no samples. On a tie the first language by name
    wins. Whole texts are parsed, however long.
    """
    frozen = tuple(sorted(samples.items()))

    @F.pandas_udf("lang_pred string, score double")
    def identify(text: pd.Series) -> pd.DataFrame:
        texts, names, scores = text.tolist(), [], [np.zeros(0)]
        for a, b in slices(texts):
            found, share = _parser(frozen).identify(texts[a:b])
            names += found
            scores.append(share)
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores)})

    return identify("text")


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and score, learnt from the columns text and lang of ``labelled``.

    Columns of ``docs`` with those names are replaced. See language_of for
    null and empty texts; an empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, language_of(sample_texts(labelled)).alias("_found")).select(*kept, "_found.lang_pred", "_found.score")
