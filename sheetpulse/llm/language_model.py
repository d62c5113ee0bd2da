"""Log-bilinear language model with noise-contrastive training.

The vectors of the last two words, each through a matrix of its own, predict
the vector of the next one. The model covers the most frequent tokens and one
class for all others, and is trained to tell real next words from noise. All
training documents take part: each task fits the model to its own documents,
and the results are averaged, in a few rounds with other documents each. Scores are normalised exactly: as both context words add to the score
of the next, the normaliser of every pair of them comes from one matrix
product.

Tokens of the class of others share its probability by their corpus counts.
Those counts cover every training document; the frequent ones are sent to the
executors, and the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.llm.text_arrays import slices, word_hashes
from sheetpulse.sources.state import checkpoint_root

#: Tokens that the model predicts one by one.
MODEL_TOKENS = 1_024
#: Tokens whose counts are sent to the executors.
FREQUENT_TOKENS = 250_000
#: Rounds of training; each takes its share of the documents, and the tasks' models are averaged after it.
ROUNDS = 3
#: Small corpora are gone through repeatedly until the model has seen so many positions.
LEAST_POSITIONS = 1_600_000
DIMENSION = 32
#: Stands for the end of a document; no word has this hash.
END = np.uint64(0)
SMOOTHING = 0.1


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and one end, and where each text begins."""
    words, begin = word_hashes(texts)
    out = np.full(len(words) + len(texts), END, np.uint64)
    out[np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(begin))] = words
    return out, begin + np.arange(len(begin))


def token_counts(docs: DataFrame) -> DataFrame:
    """(token, n) over all texts; tokens are 64-bit hashes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            parts = [np.unique(tokens(texts[a:b])[0], return_counts=True) for a, b in slices(texts)]
            token = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint64)])
            n = np.concatenate([p[1] for p in parts] or [np.zeros(0, np.int64)])
            order = np.argsort(token, kind="stable")
            token, n = token[order], n[order]
            first = np.flatnonzero(np.append(True, token[1:] != token[:-1])) if len(token) else np.zeros(0, np.int64)
            yield pd.DataFrame({"token": token[first].view(np.int64), "n": np.add.reduceat(n, first) if len(first) else n})

    return docs.select("text").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_tokens(counts: DataFrame, most: int = FREQUENT_TOKENS) -> tuple[pd.DataFrame, int]:
    """The tokens that occur more often than some count, most frequent first, and that count.

    It is the smallest count that leaves at most ``most`` tokens, found from how
    many tokens share each count, so that only those tokens leave their tasks.
    """
    above = Window.orderBy(F.desc("n"))  # over few rows: n tokens have at most about sqrt(2 n) different counts
    least = (
        counts.groupBy("n").agg(F.count(F.lit(1)).alias("tokens")).withColumn("upto", F.sum("tokens").over(above))
        .filter(F.col("upto") > most).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    )
    frequent = counts.filter(F.col("n") > least).toPandas()
    return frequent.sort_values(["n", "token"], ascending=[False, True], ignore_index=True), least


class Lookup:
    """Places of 64-bit hashes in a fixed list; -1 for those not in it."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.sorted = hashes[self.order]
        # Where each range of hashes begins, so that a search takes a few steps.
        self.bits = np.uint64(64 - 20)
        self.start = np.searchsorted(self.sorted, np.arange(1 << 20, dtype=np.uint64) << self.bits)
        self.longest = int(np.diff(np.append(self.start, len(hashes))).max(initial=0))

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        out = np.full(len(wanted), -1, np.int64)
        at, open_ = self.start[wanted >> self.bits], np.arange(len(wanted))
        for _ in range(self.longest):
            inside = at < len(self.sorted)
            at, open_ = at[inside], open_[inside]
            here = self.sorted[at]
            hit = here == wanted[open_]
            out[open_[hit]] = self.order[at[hit]]
            more = here < wanted[open_]
            at, open_ = at[more] + 1, open_[more]
        return out


@dataclass
class LogBilinear:
    """Vectors of the predicted classes, of context words, and a matrix for each of the two places before."""

    target: np.ndarray
    context: np.ndarray
    places: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int = 5) -> LogBilinear:
        """The unigram distribution of the classes, whatever the context."""
        rng = np.random.default_rng(seed)
        return cls(
            np.zeros((len(counts), DIMENSION), np.float32), rng.normal(0, 0.1, (len(counts), DIMENSION)).astype(np.float32),
            np.stack([np.eye(DIMENSION), np.eye(DIMENSION) * 0.5]).astype(np.float32), np.log(noise_share(counts)).astype(np.float32),
        )

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores by the word before and the next, by the one before that and the next, and the normaliser of every pair."""
        near = self.context @ self.places[0] @ self.target.T + self.bias
        far = self.context @ self.places[1] @ self.target.T
        near_top, far_top = near.max(1, keepdims=True), far.max(1, keepdims=True)
        total = np.exp(near - near_top) @ np.exp(far - far_top).T
        return near, far, np.log(total) + near_top + far_top.T

    def log_probability(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural logarithm of P(word | far, near); over all words the probabilities sum to 1."""
        by_near, by_far, normaliser = self.tables
        return by_near[near, word] + by_far[far, word] - normaliser[near, far]


def noise_share(counts: np.ndarray) -> np.ndarray:
    return (counts + SMOOTHING) / (counts + SMOOTHING).sum()


def row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the vectors ``values`` by their row number."""
    width = values.shape[1]
    return np.bincount((rows[:, None] * width + np.arange(width)).ravel(), values.ravel(), n * width).reshape(n, width).astype(np.float32)


def logistic(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), written over ``x`` in pieces that fit a processor's cache."""
    for part in np.array_split(x, -(-x.size // 65_536) or 1):
        np.negative(part, out=part)
        np.exp(part, out=part)
        part += 1
        np.divide(1, part, out=part)
    return x


class Trainer:
    """Fits a model by noise-contrastive estimation, with steps that shrink as slopes add up.

    ``counts`` are the classes' corpus counts, which give the noise distribution.
    """

    def __init__(self, model: LogBilinear, counts: np.ndarray, squares: dict[str, np.ndarray] | None = None, seed: int = 5):
        self.parts = {k: getattr(model, k) for k in ("target", "context", "places", "bias")}
        self.squares = squares or {k: np.full(v.shape, 1e-6, np.float32) for k, v in self.parts.items()}
        self.share, self.rng, self.seen = noise_share(counts), np.random.default_rng(seed), 0

    def learn(self, positions: np.ndarray, passes: int = 1, rate: float = 0.1, batch: int = 2048) -> None:
        """Go ``passes`` times through all rows (far, near, word) of class numbers, each time in another order."""
        self.seen += len(positions)
        for _ in range(passes):
            order = self.rng.permutation(len(positions))
            for start in range(0, len(order), batch):
                self._step(positions[order[start : start + batch]], rate)

    def _step(self, rows: np.ndarray, rate: float, noise: int = 256) -> None:
        far, near, word = rows.T
        classes = len(self.share)
        false = self.rng.choice(classes, noise, p=self.share)
        log_noise = np.log(self.share * noise).astype(np.float32)
        target, context, places, bias = self.parts.values()
        by_near, by_far = context[near], context[far]
        guess = by_near @ places[0] + by_far @ places[1]
        true, noisy = target[word], target[false]
        true_wrong = logistic((guess * true).sum(1) + bias[word] - log_noise[word]) - 1
        false_wrong = guess @ noisy.T
        false_wrong += bias[false] - log_noise[false]
        logistic(false_wrong)
        by_guess = true_wrong[:, None] * true + false_wrong @ noisy
        slopes = {
            "target": row_sums(word, true_wrong[:, None] * guess, classes) + row_sums(false, false_wrong.T @ guess, classes),
            "context": row_sums(near, by_guess @ places[0].T, classes) + row_sums(far, by_guess @ places[1].T, classes),
            "places": np.stack([by_near.T @ by_guess, by_far.T @ by_guess]),
            "bias": (np.bincount(word, true_wrong, classes) + np.bincount(false, false_wrong.sum(0), classes)).astype(np.float32),
        }
        for k, slope in slopes.items():
            slope = slope / np.float32(len(rows))
            self.squares[k] = self.squares[k] + slope**2
            self.parts[k] = self.parts[k] - np.float32(rate) * slope / np.sqrt(self.squares[k])

    @property
    def model(self) -> LogBilinear:
        return LogBilinear(**self.parts)


def train(positions: np.ndarray, classes: int, counts: np.ndarray, seed: int = 5, batch: int = 2048, steps: int = 800) -> LogBilinear:
    """Fit a model on this machine, in at least ``steps`` steps, on rows (far, near, word) of class numbers."""
    trainer = Trainer(LogBilinear.untrained(counts[:classes], seed), counts, seed=seed)
    if len(positions):
        trainer.learn(positions, -(-steps // -(-len(positions) // batch)), batch=batch)
    return trainer.model


@dataclass
class Scorer:
    """The model with the counts of the frequent tokens, most frequent first."""

    frequent: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    model: LogBilinear | None = None

    @cached_property
    def lookup(self) -> Lookup:
        return Lookup(self.frequent)

    @property
    def single(self) -> int:
        """Number of tokens with a class of their own; the next class holds the others."""
        return min(MODEL_TOKENS, len(self.frequent))

    def class_counts(self) -> np.ndarray:
        own = self.counts[: self.single]
        return np.append(own, self.total - own.sum()).astype(float)

    def classes(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Per token: its hash, place among the frequent ones, class, and the two classes before it (ends before the text); and where texts begin."""
        token, begin = tokens(texts)
        place = self.lookup(token)
        word = np.where((place >= 0) & (place < self.single), place, self.single)
        end = self.lookup(np.array([END]))[0]
        end = end if 0 <= end < self.single else self.single
        near, far = np.roll(word, 1), np.roll(word, 2)
        near[begin[:-1]] = end
        far[begin[:-1]] = end
        second = begin[:-1] + 1
        far[second[second < begin[1:]]] = end
        return token, place, word, near, far, begin


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of all rows (seen, sums), where sums are 64-bit floats."""
    seen, total = 0, None
    for batch in batches:
        for n, sums in zip(batch["seen"], batch["sums"]):
            seen, total = seen + n, np.frombuffer(sums) + (0 if total is None else total)
    if seen:
        yield pd.DataFrame({"seen": [seen], "sums": [total.tobytes()]})


def train_on_all(docs: DataFrame, scorer: Scorer) -> tuple[LogBilinear, int]:
    """Fit the model on every position of ``docs``, in Spark tasks whose models are averaged by the positions they saw.

    Also returns the number of positions.
    """
    counts = scorer.class_counts()
    start = Trainer(LogBilinear.untrained(counts), counts)
    passes = max(1, -(-LEAST_POSITIONS // max(scorer.total, 1)))
    for turn in range(ROUNDS):
        sent = docs.sparkSession.sparkContext.broadcast((scorer, start.model, start.squares))

        def learn(batches: Iterator[pd.DataFrame], turn=turn, sent=sent) -> Iterator[pd.DataFrame]:
            scorer, model, squares = sent.value
            trainer = Trainer(model, counts, dict(squares), seed=turn)
            for batch in batches:
                texts = batch["text"].tolist()
                for a, b in slices(texts):
                    _, _, word, near, far, _ = scorer.classes(texts[a:b])
                    trainer.learn(np.stack([far, near, word], 1), passes, 0.1 * (1 - turn / ROUNDS))
            if trainer.seen:
                flat = np.concatenate([v.ravel() for v in (*trainer.parts.values(), *trainer.squares.values())]).astype(float)
                yield pd.DataFrame({"seen": [trainer.seen], "sums": [(flat * trainer.seen).tobytes()]})

        own = docs.select("text").filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn)
        kinds = "seen long, sums binary"
        # Added up in a few tasks first, so that what reaches the driver stays small.
        fitted = own.mapInPandas(learn, kinds).repartition(8).mapInPandas(_added, kinds).toPandas()
        for total in _added(iter([fitted])):
            start.seen += int(total["seen"][0])
            flat = (np.frombuffer(total["sums"][0]) / total["seen"][0]).astype(np.float32)
            shapes = [v.shape for v in (*start.parts.values(), *start.squares.values())]
            cuts = np.split(flat, np.cumsum([int(np.prod(x)) for x in shapes])[:-1])
            cuts = [c.reshape(x) for c, x in zip(cuts, shapes)]
            start.parts, start.squares = dict(zip(start.parts, cuts)), dict(zip(start.squares, cuts[len(start.parts) :]))
    return start.model, start.seen


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probability of every text under a model learnt from ``training``.

    ``docs`` needs doc_id and text, ``training`` text; other columns are left
    out. Rows that share an id are scored each for itself. Tokens are words (runs without ASCII white space, A-Z as a-z)
    and one end per text. The result has doc_id, n_tokens, n_known (tokens that
    occur in training), train_tokens, base_score (by smoothed token counts
    alone) and score (by the model). Null and empty texts are an end alone.
    Without training texts every token is unknown and equally likely.
    """
    checkpoint_root(docs.sparkSession)
    counts = token_counts(training).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent, least = frequent_tokens(counts)
    scorer = Scorer(frequent["token"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), total, distinct)
    classes = scorer.class_counts()
    scorer.model, _ = train_on_all(training, scorer)
    sent = docs.sparkSession.sparkContext.broadcast(scorer)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = sent.value
        weight = np.append(np.log10(scorer.counts + SMOOTHING), 0.0)  # place -1 adds nothing yet
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for a, b in slices(texts):
                token, place, word, near, far, begin = scorer.classes(texts[a:b])
                per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[begin])
                rare = place < 0
                rare_begin = np.concatenate([[0], np.cumsum(rare)])[begin]
                rare_tokens = token[rare].view(np.int64)
                other = word == scorer.single
                yield pd.DataFrame({
                    "doc_id": ids[a:b], "n_tokens": np.diff(begin), "n_frequent": per_text(~rare), "n_other": per_text(other),
                    "frequent": per_text(weight[place]), "frequent_other": per_text(weight[place] * other),
                    "by_class": per_text(scorer.model.log_probability(far, near, word)) / np.log(10),
                    "rare": [rare_tokens[i:j] for i, j in zip(rare_begin, rare_begin[1:])],
                })

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        score,
        "doc_id long, n_tokens long, n_frequent long, n_other long, frequent double, frequent_other double, by_class double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts.filter(F.col("n") <= least), "token", "left")
        .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_weight"), F.count("n").alias("rare_known"))
    )
    # The smoothed counts of all tokens, and of those without a class of their own, an unknown one included.
    everything = total + SMOOTHING * (distinct + 1)
    others = float(classes[-1]) + SMOOTHING * (distinct - scorer.single + 1)
    rare_weight = F.coalesce("rare_weight", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent") + rare_weight - F.col("n_tokens") * float(np.log10(everything))).alias("base_score"),
        (F.col("by_class") + F.col("frequent_other") + rare_weight - F.col("n_other") * float(np.log10(others))).alias("score"),
    )
