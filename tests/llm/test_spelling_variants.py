"""Spelling variants against brute force. Words are made up for the tests."""

import random

import pytest

from kedai.llm import spelling_variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(words):
    found = {}
    for w, n in words.items():
        near = [v for v in words if w is not None and v is not None and v != w and one_edit(w, v)]
        best = min(near, key=lambda v: (-words[v], v.encode()), default=None)
        form = best if near and words[best] >= 10 * n else None
        found[w] = (form, n, len(near), words[form] if form else None)
    def root(w):
        return root(found[w][0]) if found[w][0] else w
    return {w: (f, root(w), n, k, m) for w, (f, n, k, m) in found.items()}


@pytest.mark.parametrize("block_words", [2_048, 7])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling_variants, "BLOCK_WORDS", block_words)
    rng = random.Random(block_words)
    words = {"".join(rng.choices("abéc", k=rng.randint(1, 7))): rng.choice([2, 3, 30, 400, 5000]) for _ in range(700)}
    words |= {"a" * 300: 2, "a" * 299: 40, None: 5, "aab": 2, "aaab": 20, "aaaab": 200, "aaaaab": 2000}
    found = spelling_variants.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    rows = {r.word: tuple(r)[1:] for r in found.collect()}
    assert rows == brute(words) and found.count() == len(words)


def test_runs_are_counted_over_whole_texts(spark):
    texts = [(1, "Straßen straßen; STRASSEN x" + " filler" * 5000), (2, None), (3, ""), (3, "straßen1strassen÷abcdefg"), (3, "abc abc")]
    found = spelling_variants.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"), 7, 2)
    assert {tuple(r) for r in found.collect()} == {("straßen", 3)}
    assert spelling_variants.group_variants(found.limit(0)).count() == 0
