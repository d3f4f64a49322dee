"""Scoring toxic language by matching clauses with a weighted pattern grammar.

A text goes through a chain of finite-state transducers, each of which rewrites what the one
before it gives:

1. the *lexicon* turns every word into a symbol: insult, threat, target (a person spoken to or
   about), negation, report (someone else's words) or other, and keeps the ends of sentences;
2. the *report* transducer marks the insults and threats that follow a report;
3. the *negation* transducer marks those that follow a negation;
4. the *target* transducer marks, of the rest, those with a target before or after them.

The words between belong to the same sentence and are at most ``REACH``, whatever their
length.  What is then left of every insult or threat is a clause of one kind, and each kind
has a weight.  A document's score is the probability that the sum of its weights stands for,
where each doubling of a kind's clauses counts the same.  ``not``, ``you`` and ``he said``
matter only beside an insult or threat.

The general lexicon below is a start.  ``fit`` adds the insults of the corpus's own
languages: word beginnings that labelled toxic documents hold and clean ones don't.  Some of
them also occur in clean texts by chance, but hardly twice; these count from the second on.
It also learns the weights, one for the length of a text among them, as chance hits grow with
it.  It reads a bounded sample of labelled rows (``fit_rows``, chosen by a hash of the id);
``score`` reads every whole text.

Defined results: a null or empty text matches nothing and gets the score of texts
without clauses; equal texts get equal scores, repeated rows too; without any labels, or with
an empty table, the general lexicon and the prior weights are used.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quarry.llm.tables import Recent, map_batches, one_model, strings

# Words of each symbol in English, German, French and Spanish.
INSULTS = """idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb fool
imbecile filth vermin dummkopf abschaum arschloch versager dreckig imbécile salaud connard
ordure minable estúpido imbécil basura escoria inútil""".split()
THREATS = """kill hurt destroy murder strangle stab töten umbringen vernichten tuer détruire
frapper matar destruir golpear""".split()
TARGETS = """you your he she they him her them his their du dein ihr euch sie tu toi vous ton
votre ils elles tú usted ustedes ellos ellas""".split()
NEGATIONS = """not no never nobody isn't aren't don't won't nicht kein keine nie pas jamais aucun
nunca jamás ningún""".split()
REPORTS = """said says called wrote reported quoted alleged claimed sagte nannte schrieb dit
appelé écrit dijo llamó escribió""".split()

CLAUSES = ["insult", "aimed insult", "threat", "aimed threat", "denied", "reported", "repeated"]
PRIOR_WEIGHTS = [1.5, 3.0, 0.3, 3.0, 0.2, 0.2, 2.0, 0.0]  # the last for a text's length
PRIOR_BIAS = -3.0
REACH = 4  # words that may stand between the parts of a clause
SHORTEST_STEM, LONGEST_STEM = 4, 9
KEPT_WORDS = 100_000
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?\n]")

# Symbols: i insult, t threat, y target, n negation, r report, u insult if repeated, x other
# word, . end of a sentence; the transducers turn i and t into d (denied), q (reported), and
# I and T (aimed).
_BETWEEN = f"[^.it]{{0,{REACH}}}"
_AIMED = str.maketrans("it", "IT")
TRANSDUCERS = [
    (re.compile(f"r(?:{_BETWEEN}[it])+"), str.maketrans("it", "qq")),
    (re.compile(f"n{_BETWEEN}[it]+"), str.maketrans("it", "dd")),
    (re.compile(f"y{_BETWEEN}[it]+"), _AIMED),
    (re.compile(f"[it]+{_BETWEEN}y"), _AIMED),
]


@dataclass(frozen=True)
class Grammar:
    """A fitted grammar: learned insult stems, those that count from the second on, clause
    weights and bias."""
    stems: tuple[str, ...] = ()
    repeated: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS)
    bias: float = PRIOR_BIAS
    insults: tuple[str, ...] = field(default=tuple(INSULTS))
    threats: tuple[str, ...] = field(default=tuple(THREATS))

    def symbols(self, text: str) -> str:
        """The text as one symbol per word and end of sentence."""
        return "".join(map(one_model(_lexicon, self).__getitem__, _TOKEN.findall(text)))

    def clauses(self, text: str) -> list[int]:
        """How often each kind of clause matches in ``text``."""
        return self._matched(self.symbols(text))

    def _matched(self, symbols: str) -> list[int]:
        if "i" in symbols or "t" in symbols:
            for pattern, change in TRANSDUCERS:
                symbols = pattern.sub(lambda m: m[0].translate(change), symbols)
        return [*map(symbols.count, "iItTdq"), max(0, symbols.count("u") - 1)]

    def features(self, text: str) -> list[float]:
        """What the weights apply to: the clauses of each kind and the length, in doublings."""
        symbols = self.symbols(text)
        return [math.log2(1 + n) for n in (*self._matched(symbols), len(symbols) / 100)]

    def score(self, text: str) -> float:
        total = self.bias + sum(w * x for w, x in zip(self.weights, self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _lexicon(grammar: Grammar) -> Recent:
    """The symbol of every word, found once for each."""
    symbol = {w: c for c, words in (("y", TARGETS), ("n", NEGATIONS), ("r", REPORTS), ("i", grammar.insults),
                                    ("i", [f"{w}s" for w in grammar.insults]), ("t", grammar.threats)) for w in words}
    symbol |= dict.fromkeys(".!?\n", ".")

    def find(word: str) -> str:
        word = word.lower()
        if known := symbol.get(word) or symbol.get(word.split("'")[0]):
            return known
        return "i" if word.startswith(grammar.stems) else "u" if word.startswith(grammar.repeated) else "x"

    return Recent(find, KEPT_WORDS)


def _beginnings(text: str) -> set[tuple[str, bool]]:
    """The beginnings of a text's words; with True those that several of its words have."""
    once, again = set(), set()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        own = {word[:k] for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)}
        again |= own if n > 1 else own & once
        once |= own
    return {(b, False) for b in once} | {(b, True) for b in again}


def learn_stems(toxic: list[str], clean: list[str]) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Word beginnings that mark toxic texts which the general lexicon misses: those that do so
    alone, and those that do so when repeated.

    Takes the beginning found in most texts still unexplained and in few clean texts, until
    none is clearly telling.  Of equal ones it takes that of most different words, then the
    longest.
    """
    start = Grammar()
    unexplained = [t for t in toxic if not any(start.clauses(t))]
    missed = [_beginnings(t) for t in unexplained]
    words = {w for t in unexplained for w in _WORD.findall(t.lower())}
    width = Counter(w[:k] for w in words for k in range(SHORTEST_STEM, LONGEST_STEM + 1))
    in_clean: Counter[tuple[str, bool]] = Counter()
    candidates = {b for b, n in Counter(b for m in missed for b in m).items() if n >= 3}
    missed = [m & candidates for m in missed]
    counts = Counter(b for m in missed for b in m)
    for text in clean:
        in_clean.update(candidates & _beginnings(text))
    share = max(1, len(toxic)) / max(1, len(clean))  # as if there were as many clean texts as toxic ones
    found: dict[bool, list[str]] = {False: [], True: []}
    while missed:
        worth = lambda b: counts[b] - 10 * share * in_clean[b]
        best = max(counts, key=lambda b: (worth(b), width[b[0]], len(b[0]), b), default=None)
        if best is None or worth(best) <= 0 or counts[best] < max(3, 0.02 * len(missed)):
            break
        found[best[1]].append(best[0])
        counts.subtract(b for m in missed if best in m for b in m)
        missed = [m for m in missed if best not in m]
    return tuple(found[False]), tuple(found[True])


def _fit_weights(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Logistic regression that is pulled towards the prior weights."""
    prior = np.array([*PRIOR_WEIGHTS, PRIOR_BIAS])
    a, w = np.column_stack([x, np.ones(len(x))]), prior.copy()
    pull = np.diag([1.0] * len(PRIOR_WEIGHTS) + [0.01])
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T * (p * (1 - p)) @ a + pull, a.T @ (y - p) - pull @ (w - prior))
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w[:-1])), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic", fit_rows: int = 6_000) -> Grammar:
    """Learn a grammar from ``docs`` and a table of 0/1 labels by document id.

    At most ``fit_rows`` labelled ids are used, half of them toxic where there are that
    many: those with the smallest hash.  Only their texts reach the driver.
    """
    own = F.col(f"`{doc_id}`")
    order = F.xxhash64(own.cast("string"), F.lit("fit"))
    texts = {}
    for value in (1, 0):
        chosen = (labels.filter(own.isNotNull() & (F.col(label) == value))
                  .select(own.alias("id"), order.alias("order")).distinct()
                  .orderBy("order", "id").limit(fit_rows // 2))
        known = docs.select(own.alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("t"))
        rows = known.join(F.broadcast(chosen), "id").select("t").distinct()
        texts[value] = sorted(r.t for r in rows.collect())
    toxic, clean = texts[1], texts[0]
    if not toxic or not clean:
        return Grammar()
    return _learned(toxic, clean)


def _learned(toxic: list[str], clean: list[str]) -> Grammar:
    grammar = Grammar(*learn_stems(toxic, clean))
    x = np.array([grammar.features(t) for t in toxic + clean])
    weights, bias = _fit_weights(x, np.array([1.0] * len(toxic) + [0.0] * len(clean)))
    return Grammar(grammar.stems, grammar.repeated, weights, bias)


def score(docs: DataFrame, grammar: Grammar, *, text: str = "text", out: str = "score",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the toxicity score of every whole text, between 0 and 1.

    ``keep`` names the columns to carry along (default: all).  A column already called
    ``out`` is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != out]
    schema = StructType([*(docs.schema[c] for c in kept), StructField(out, DoubleType())])
    n = kept.index(text) if text in kept else len(kept)

    def run(batch: pa.RecordBatch) -> dict:
        scores = [grammar.score(t) for t in strings(batch.column(n))]
        return dict(zip([*kept, out], [*batch.columns[:len(kept)], pa.array(scores, pa.float64())]))

    cols = [F.col(f"`{c}`") for c in kept]
    if n == len(kept):
        cols.append(F.col(f"`{text}`").alias("\0text"))
    return map_batches(docs.select(*cols), run, schema)
