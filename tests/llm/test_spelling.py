"""Spelling variants against comparing every word with every other."""

import random

import pytest

from salesmart.llm import spelling
from salesmart.llm.spelling import letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(n, ratio):
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[word] = best if best and n[best] >= ratio * n[word] else None
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


@pytest.mark.parametrize("tile_words, letters, ratio", [(1024, "abé", 10), (8, "ab", 2)])
def test_variants_equal_brute_force(spark, monkeypatch, tile_words, letters, ratio):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 5)
    rng = random.Random(3)
    n = {"".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))): int(2 + 3000 ** rng.random())
         for _ in range(250)}
    n |= {"x" * 4000: 2, "x" * 3999 + "y": 30, "x" * 4001: 400}  # far longer than the rest
    words = spark.createDataFrame([(w, "clash") for w, count in n.items() for _ in range(count)]
                                  + [(None, "clash"), ("ab", "clash"), ("single", "clash")],
                                  "word string, n string")
    found = spelling_variants(words, min_letters=3, min_count=2, ratio=ratio).collect()
    assert {tuple(r) for r in found} == brute_force(n, ratio) and len(found) == len(n)


def test_odd_input(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_variants(empty).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(empty, ratio=1)
    texts = spark.createDataFrame([("Über 3 ÄPFEL-don't",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(texts.text)).collect()] == [
        ["Über", "ÄpfeL".replace("L", "l"), "don", "t"], [], []]
