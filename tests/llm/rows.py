"""Small document tables with awkward rows, all made up for the tests."""

import random
import re

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

ODD_TEXTS = [
    None,
    "",
    " \t\n\x0b ",
    "one",
    "One two",
    "one TWO",
    "café naïve word 你好 \U0001f600 \u0085 end",
    "nul \x00 byte and <|endoftext|> marker",
    "x" * 5000,
    "  same line here  \nSAME LINE HERE\n\nshort\n",
    "other\nsame line here",
]


def odd_documents(spark, copies=40, seed=3):
    """Odd texts, a hot source, exact and near copies, shared passages and one very long text."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["The", "the", "Über"]
    sentence = lambda n: [rng.choice(words) for _ in range(n)]
    texts = list(ODD_TEXTS)
    base, passage = sentence(60), sentence(30)
    for i in range(copies):
        near = list(base)
        for _ in range(i % 4):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
        texts.append(" ".join(sentence(rng.randrange(1, 40)) + passage[i % 15 :] + sentence(rng.randrange(0, 9))))
        small = sentence(8)
        texts += [" ".join(small), " ".join(small).upper() if i % 2 else "\n".join([*small[:-1], "last"])]
    texts.append(" ".join(sentence(20_000)))
    rng.shuffle(texts)
    rows = [(i * 3 + 1, t, "en", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}", None) for i, t in enumerate(texts)]
    return with_extra_columns(spark.createDataFrame(rows, SCHEMA))


def with_extra_columns(df):
    """Columns named like those the operators use inside."""
    names = ["id", "key", "n", "size", "copies", "keep_id", "rank", "head", "mark", "component", "spans", "_text", "_id"]
    return df.select("*", *[F.lit(n).alias(n) for n in names])


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def texts_of(df):
    return {r["doc_id"]: r["text"] or "" for r in df.select("doc_id", "text").collect()}
