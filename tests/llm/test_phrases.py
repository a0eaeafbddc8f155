"""Phrases against brute force. Texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from kedai.llm import phrases


def brute(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        own = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in own.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        kept = []
        for p, a in own.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:best])]
    return set(found)


def check(spark, rows, least, best):
    docs = spark.createDataFrame([(i, t, lang, 5, "n") for i, (t, lang) in enumerate(rows)], "key long, text string, lang string, n long, size string")
    found = phrases.best_phrases(docs, least, best)
    got = [tuple(r) for r in found.collect()]
    assert set(got) == brute(rows, least, best) and len(got) == len(set(got))
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    return got


def test_phrases_equal_brute_force(spark):
    rng = random.Random(11)
    words = ["a", "B", "b", "été", "É", "new", "York", "city", "x" * 200, "\x00", "-"]
    rows = [(rng.choice([" ", "", "\t"]).join(w + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " ! "]) for w in rng.choices(
        words, weights=range(12, 1, -1), k=rng.randint(0, 60))), rng.choice(["en", "de", None, "und"])) for _ in range(500)]
    rows += [(None, "en"), ("", None), ("one", "fr")] + [("New York city hall", "en")] * 40
    assert len(check(spark, rows, 30, 2_000)) > 50
    check(spark, rows, 5, 20)


def test_one_long_text_and_no_text(spark):
    check(spark, [("the very same words " * 60_000, None), ("a.b", "en")], 30, 2_000)
    assert phrases.best_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
