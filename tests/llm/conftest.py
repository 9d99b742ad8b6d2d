import random

import pytest

WORDS = "the of and to in river stone maple copper window garden north lantern violet harbour".split()


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with odd rows: nulls, blanks, copies, near copies, shared passages and a long text."""
    rng = random.Random(7)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    passage = say(60)
    base = say(300)
    out = [None, None, "", " \t\n", "!?", "One", "one", "ONE ", "É é", "é É", "a  b", "a b", passage,
           say(30) + " " + passage + " " + say(20), say(10) + ". " + passage.upper() + "\n" + say(5),
           base, base, base + " more", base.replace(" ", "  "), base[:-3], say(20000), "x" * 50000,
           "\U0001F600 smile \U0001F600", "a\x00b c\x0bd\x1ce", "0"]
    return out + [say(rng.randrange(1, 80)) for _ in range(40)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, and extra columns named like those the operators make."""
    rows = [(i * 3 + 1, t, "en" if i % 2 else None, i, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id int, name string, h string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")
