"""Small corpora made up for the tests, odd rows included."""
import random

SCHEMA = "doc_id long, text string, lang string, source string, digest string, row int"


def documents(spark, n=60, seed=3):
    """Random prose with copies, near copies, a shared passage, nulls, blanks and one long text.

    The columns ``digest`` and ``row`` clash with names the operators use inside.
    """
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=120))
    texts = []
    for i in range(n):
        body = rng.choices(words, k=rng.randint(1, 150))
        if i % 7 == 3:
            body = texts[i - 1].split(" ")
            if i % 2:
                body[len(body) // 2] = "changed"
        texts.append(" ".join(body) + (f"\n{passage}" if i % 11 == 5 else ""))
    texts[4:10] = [None, "", " \t\n", "one two", "One  TWO", "é" * 300]
    texts[20] = " ".join(rng.choices(words, k=5000))
    texts[21] = texts[22] = "x" * 1000
    rows = [(100 - i, t, "en", [None, "b", "a", "a", "a"][i % 5], "d", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}
