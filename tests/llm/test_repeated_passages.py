"""Removal of repeated passages against brute force. Texts are made up for the tests."""

import random
import re
from collections import Counter

from kedai.llm.repeated_passages import remove_repeats


def brute(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, row long, windows string")
    found = sorted(tuple(r) for r in remove_repeats(docs).collect())
    assert found == [(i, *r) for i, r in enumerate(brute(texts))]
    return sum(r[2] for r in found)


def test_removal_equals_brute_force(spark):
    rng = random.Random(12)
    prose = lambda n, letters="abcdefgh": ["".join(rng.choices(letters, k=3)) for _ in range(n)]
    shared = [prose(n) for n in (34, 35, 36, 60, 200, 90)]
    texts = [None, "", " \n", "one two"]
    for _ in range(300):
        parts = []
        for _ in range(rng.randint(0, 4)):
            own = rng.choice(shared)
            a = rng.choice([0, 0, rng.randint(0, len(own))])
            parts += prose(rng.choice([0, 1, 5, 50])) + own[a:rng.choice([len(own), len(own), a + 40])]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(parts))
    texts += [" ".join(["same"] * n) for n in (34, 35, 36, 100)] + [" ".join(["ab", "cd"] * 40), " ".join(shared[4]).upper(), "é ß " * 30]
    assert check(spark, texts) > 1_000


def test_one_long_text_and_no_text(spark):
    rng = random.Random(13)
    words = [str(rng.random()) for _ in range(150_000)]
    assert check(spark, [" ".join(words + words[500:540]), None]) == 80
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
