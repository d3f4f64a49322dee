"""Budgets follow the weights, shortages go to siblings first, and the choice is exact."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import mixing

WEIGHTS = {"domain": {"web": 0.5, "books": 0.5}, "lang": {"en": 3.0, "de": 1.0}}


def _budgets(spark, leaves, total, epochs=1):
    df = spark.createDataFrame(leaves, "domain string, lang string, tokens long")
    out = mixing.leaf_budgets(df, ["domain", "lang"], total, WEIGHTS, max_epochs=epochs)
    return {(r.domain, r.lang): round(r.budget, 6) for r in out.collect()}


def test_budgets(spark):
    leaves = [("web", "en", 1000), ("web", "de", 1000), ("books", "en", 50), ("books", "de", 1000)]
    # the 100 tokens that English books lack go to German books, not to the web
    assert _budgets(spark, leaves, 400.0) == {("web", "en"): 150, ("web", "de"): 50,
                                              ("books", "en"): 50, ("books", "de"): 150}
    # once all books are used up, the rest goes to the web
    short = [("web", "en", 1000), ("web", "de", 1000), ("books", "en", 50), (None, None, 0)]
    assert _budgets(spark, short, 400.0) == {("web", "en"): 262.5, ("web", "de"): 87.5,
                                             ("books", "en"): 50, (None, None): 0}


def test_choice(spark):
    rows = [(k, "web" if k % 3 else "books", "en" if k % 2 else None, "word " * (k % 7 + 1)) for k in range(900)]
    rows += [(5, *rows[5][1:]), (None, "web", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, text string")
    levels = {c: F.col(c) for c in ("domain", "lang")}
    mix = lambda share, epochs: mixing.mix(docs, levels, mixing.word_count(F.col("text")), share, WEIGHTS,
                                           key=["doc_id", "text"], max_epochs=epochs).collect()
    total = sum(len((r[3] or "").split()) for r in rows)
    chosen = mix(0.5, 3)
    assert 0.5 * total - 60 < sum(r.tokens for r in chosen) <= 0.5 * total
    epochs = defaultdict(list)
    for r in chosen:
        epochs[r.row.doc_id, r.domain].append(r.epoch)
    assert all(set(e) == set(range(max(e) + 1)) for e in epochs.values())
    assert chosen and Counter(mix(0.5, 3)) == Counter(chosen)
    assert Counter(r.row for r in mix(1.0, 1)) == Counter(docs.collect())
    assert mixing.mix(docs.limit(0), levels, F.lit(1), 1.0, WEIGHTS, key=["doc_id"]).count() == 0


def test_smallest_budget_that_leaves_nothing_out(spark):
    leaves = [("web", "en", 1000), ("web", "de", 700), ("books", "en", 50), ("books", None, 10), (None, None, 0)]
    df = spark.createDataFrame(leaves, "domain string, lang string, tokens long")
    total = mixing.whole_budget(df, ["domain", "lang"], WEIGHTS, max_epochs=4)
    # German web texts need 700 and English ones get three times that; books last for 240
    assert round(total, 3) == 700 + 2100 + 240
    assert all(_budgets(spark, leaves, total, 4)[d, k] >= n for d, k, n in leaves)
    below = _budgets(spark, leaves, total - 1, 4)
    assert below["web", "de"] < 700


def test_training_mix_keeps_every_document_and_meets_the_shares(spark):
    rows = [(k, f"src{k % 4}", "en", "seven words stand in each text here") for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    times = Counter(r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect())
    # web, reference, books and forums: 40, 30, 20 and 10 percent
    assert times == {k: 4 - k % 4 for k in range(400)}


def test_total_is_no_window_over_all_leaves(spark):
    df = spark.createDataFrame([("web", "en", 10)], "domain string, lang string, tokens long")
    budgets = mixing.leaf_budgets(df, ["domain", "lang"], 5.0, WEIGHTS, max_epochs=1)
    plan = budgets._jdf.queryExecution().analyzed().toString()
    assert "windowspecdefinition" in plan
    assert not re.search(r"sum\(capacity#\d+\) windowspecdefinition\(0, specifiedwindowframe\(RowFrame, "
                         r"unboundedpreceding\$\(\), unboundedfollowing", plan)
