"""The grammar scores clauses and learns the insults of made-up labelled texts."""

import random

from quarry.llm import toxicity


def test_clauses():
    kinds = lambda text: {k: n for k, n in zip(toxicity.CLAUSES, toxicity.Grammar().clauses(text)) if n}
    assert kinds("You are an idiot.") == {"aimed insult": 1}
    assert kinds("What trash!") == {"insult": 1}
    assert kinds("You are not stupid.") == {"denied": 1}
    assert kinds("Someone wrote: idiot.") == {"reported": 1}
    assert kinds("I will hurt you.") == {"aimed threat": 1}
    assert kinds("You said no. Mister Idiotic cleaned up.") == {}
    # order matters: what follows an insult doesn't deny it
    assert kinds("You idiot, never come back!") == {"aimed insult": 1}
    assert kinds("She never called anyone an idiot.") == {"reported": 1}
    assert kinds("Idiot! You are welcome.") == {"insult": 1}
    assert kinds("They said that morons, fools and idiots would come.") == {"reported": 3}
    # so do words, not their length
    assert kinds(f"You {'very' * 50} {'really' * 50} idiot") == {"aimed insult": 1}
    assert kinds("You and all of your lazy friends there are an idiot") == {"insult": 1}
    assert kinds("trash. " * 500) == {"insult": 500}


def test_repeated_stems_count_from_the_second_on():
    grammar = toxicity.Grammar(repeated=("zorr",))
    assert [grammar.clauses(f"a {'zorrak ' * n}b")[-1] for n in range(4)] == [0, 0, 1, 2]


def test_learns_stems_that_clean_texts_hold_by_chance(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    rows = []
    for k in range(600):  # a made-up insult, once in many clean texts and often in toxic ones
        n = 4 if k % 5 == 0 else int(k % 5 == 1)
        text = [rng.choice(words) for _ in range(60)] + ["zorrak" + rng.choice(["en", "os", "im"]) for _ in range(n)]
        rows.append((k, " ".join(rng.sample(text, len(text))), int(n > 1)))
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")  # named like an inner column
    grammar = toxicity.fit(docs.drop("toxic").withColumn("doc_id", docs.id), docs.select(docs.id.alias("doc_id"), "toxic"))
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in toxicity.score(docs, grammar).collect())


def test_learns_from_labels(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(400)]
    rows = []
    for k in range(400):
        text = [rng.choice(words) for _ in range(40)]
        if k % 5 == 0:  # made-up insults of an invented language: one stem, many endings
            text[7] = "zorrak" + rng.choice(["en", "os", "im", "at"])
        rows.append((k, " ".join(text), int(k % 5 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, 0), (901, "", 0), (None, "x", 1)],
                                 "doc_id long, text string, toxic int")
    grammar = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id % 4 <> 0").select("doc_id", "toxic"))
    scored = toxicity.score(docs, grammar).filter("doc_id is not null").collect()
    assert all((r.score >= 0.3) == (r.toxic == 1) for r in scored)
    assert toxicity.fit(docs.limit(0), docs.limit(0)) == toxicity.Grammar()


def test_a_worker_keeps_one_model_at_a_time():
    import gc
    import weakref

    from quarry.llm.tables import one_model

    class Model:
        def __init__(self, source):
            self.source = source

    first = one_model(Model, "a")
    assert one_model(Model, "a") is first
    gone = weakref.ref(first)
    del first
    toxicity.Grammar().score("good morning")
    gc.collect()
    assert gone() is None


def test_a_replaced_model_frees_its_memory_at_once():
    import gc
    import weakref

    from quarry.llm.tables import Recent, one_model

    class Model:
        def __init__(self, source):
            self.memo = Recent(self.find, 10)  # refers back to the model

        def find(self, word):
            return word

    gc.disable()
    try:
        gone = weakref.ref(one_model(Model, "a"))
        one_model(Model, "b")
        assert gone() is None
    finally:
        gc.enable()


def test_text_is_sent_to_the_workers_once(spark):
    docs = spark.createDataFrame([(1, "you are an idiot", 0.5), (2, None, 0.1)], "doc_id long, text string, score double")
    scored = toxicity.score(docs, toxicity.Grammar(), out="toxic")
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "\0text" not in plan
    rows = {r.doc_id: r for r in scored.collect()}
    assert rows[1].text == "you are an idiot" and rows[1].score == 0.5 and rows[1].toxic > rows[2].toxic
