"""Judging documents by rules that vote, weighted by how often each rule is right.

Every rule looks at one measure of a text and votes *good*, *bad* or abstains.  No
labels are needed: expectation-maximisation treats the true quality as hidden and
estimates from the agreement between rules how often each one votes which way on good
and on bad documents.  A document is kept when the posterior probability of being
good, given all votes, reaches ``keep_at``; one failed rule alone does not remove it.

There are at most 3 ** (number of rules) different combinations of votes, so Spark
counts them over the whole corpus and only those counts reach the driver.

Defined results: a null or empty text has no words, and texts without words fail the
base rule; equal texts get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.tables import map_batches, materialize, strings

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Frequent short words of running English, German, French and Spanish text.
COMMON = frozenset(w.encode() for w in """the of and to in a is that for it was on are as with by
this be at from der die und den von zu das mit sich des auf für ist im dem nicht ein eine le la les
et un une du est pour que qui dans par sur pas au avec el los las del se por con no para su al lo
como en de""".split())
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_letters", "n_common"]


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text.

    ``n_repeat_words`` counts the words that lie in a window of five words found twice
    or more in the text; ``n_dup_lines`` the lines with a word that equal an earlier one.
    """
    words = text.encode("utf-8", "replace").split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for k, window in enumerate(windows):
            if counts[window] > 1:
                repeated += k + WINDOW - max(k, covered)
                covered = k + WINDOW
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(lines),
            sum(len(w) for w in words if w.isalpha() or not w.isascii()),
            sum(map(COMMON.__contains__, words)))


def with_measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the ``MEASURES`` of its text."""
    schema = StructType([docs.schema[doc_id], *(StructField(m, LongType()) for m in MEASURES)])

    def run(batch: pa.RecordBatch) -> dict:
        found = np.array([measure(t) for t in strings(batch.column(1))], np.int64)
        return {doc_id: batch.column(0)} | dict(zip(MEASURES, found.T.copy()))

    return map_batches(docs.select(doc_id, text), run, schema)


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains."""
    name: str
    good: Column
    bad: Column


def default_rules() -> list[Rule]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))

    def share(part: str, whole: Column, good: float, bad: float) -> tuple[Column, Column]:
        return F.col(part) / whole <= good, F.col(part) / whole > bad

    word_length = F.col("word_chars") / words
    common = F.col("n_common") / words
    letters = F.col("n_letters") / F.greatest(F.col("word_chars"), F.lit(1))
    return [
        Rule("length", words >= 40, words < 15),
        Rule("word length", word_length.between(3, 10), ~word_length.between(2, 16)),
        Rule("symbols", *share("n_symbols", words, 0.02, 0.10)),
        Rule("repeated lines", *share("n_dup_lines", lines, 0.30, 0.60)),
        Rule("repeated phrases", *share("n_repeat_words", words, 0.15, 0.30)),
        Rule("plain words", letters >= 0.6, letters < 0.4),
        Rule("common words", common >= 0.1, (common < 0.04) & (words >= 30)),
    ]


_GOOD, _BAD, _ABSTAIN = 0, 1, 2


def votes(rules: list[Rule]) -> Column:
    """All votes of a document as one number, a base-3 digit per rule."""
    digits = [F.when(r.bad, _BAD).when(r.good, _GOOD).otherwise(_ABSTAIN) * 3 ** k
              for k, r in enumerate(rules)]
    return sum(digits, F.lit(0)).cast("int")


def posterior(codes: np.ndarray, counts: np.ndarray, n_rules: int,
              rounds: int = 200) -> np.ndarray:
    """P(good | votes) for each combination of votes, by expectation-maximisation.

    Starts from the share of good votes; the small prior keeps a rule's estimated
    accuracy away from 0 and 1 and on the side of its own vote.
    """
    digits = codes[:, None] // 3 ** np.arange(n_rules) % 3
    good, bad = (digits == _GOOD).sum(1), (digits == _BAD).sum(1)
    p = (good + 1.0) / (good + 3.0 * bad + 2.0)
    one_hot = np.eye(3)[digits]  # combination, rule, vote
    prior = np.array([[4.0, 1.0, 1.0], [1.0, 4.0, 1.0]])  # given good, given bad
    for _ in range(rounds):
        weight = np.stack([p, 1 - p]) * counts
        chance = np.einsum("yc,crv->yrv", weight, one_hot) + prior[:, None, :]
        chance /= chance.sum(2, keepdims=True)
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        log = np.log(share)[:, None] + np.einsum("crv,yrv->yc", one_hot, np.log(chance))
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -700, 700)))
        if np.abs(new - p).max(initial=0) < 1e-9:
            break
        p = new
    return p


def judge(docs: DataFrame, *, rules: list[Rule] | None = None, keep_at: float = 0.5,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, measures, ``base_failed``, ``p_good`` and ``kept``.

    The base rule removes texts of under 10 words and texts in which over a fifth of
    the words lie in repeated phrases; the votes decide on the others.
    """
    rules = default_rules() if rules is None else rules
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = materialize(with_measures(docs, doc_id, text)
                           .withColumn("base_failed", base).withColumn("votes", votes(rules)))
    seen = sorted(measured.groupBy("votes").count().collect())
    codes, counts = (np.array([r[k] for r in seen], np.int64) for k in (0, 1))
    p = posterior(codes, counts.astype(float), len(rules))
    table = measured.sparkSession.createDataFrame(
        [(int(c), float(x)) for c, x in zip(codes, p)], "votes int, p_good double")
    return (measured.join(F.broadcast(table), "votes", "left").drop("votes")
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_at)))
