"""Spelling variants, compared with a brute-force version. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cardsieve.llm import spelling
from tests.conftest import bag, rows_of


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(texts: list[str | None]) -> list[tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows, forms = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
        rows[word] = (forms.get(word), n, len(others), counts[best] if word in forms else None)
    found = []
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while root in forms:
            root = forms[root]
        found.append((word, form, root, n, n_near, form_n))
    return bag(found)


def texts_of_variants(seed: int) -> list[str]:
    rng = random.Random(seed)
    words = ["étrange", "letter", "Letter", "lettre", "latter", "banana", "bananas", "aaaaaa", "aaaaaaa", "straße", "ÀÉÎÕÜß", "x" * 300]
    texts = []
    for word in words:
        n = rng.choice([5, 30, 200])
        texts += [word] * n
        for _ in range(3):
            at, letter = rng.randrange(len(word)), rng.choice("abeéz")
            texts += [word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1 :]] * rng.choice([1, 5, 6, 40])
    rng.shuffle(texts)
    return [" ".join(texts[i : i + 50]) for i in range(0, len(texts), 50)]


@pytest.mark.parametrize("seed", range(3))
def test_variants_match_brute_force(spark, seed):
    texts = [*texts_of_variants(seed), None, "", "too few or tiny words", "١٢٣ 7letter7 sixsix"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert rows_of(found) == brute_force(texts)


def test_chains_lead_to_one_root(spark):
    chain = {"abcdef": 5, "abcdeg": 25, "abcdhg": 125, "abcihg": 625, "abjihg": 3125}
    docs = spark.createDataFrame([(" ".join([w] * n),) for w, n in chain.items()], "text string")
    assert {row["root"] for row in spelling.spelling_variants(docs).collect()} == {"abjihg"}


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_neighbourhoods_are_whole(monkeypatch):
    """Also where a long word's neighbours come in parts."""
    rng = np.random.default_rng(1)
    symbols = rng.integers(0, spelling.SYMBOLS, (2, 9))

    def hashed(word):
        return int(spelling.reduced_hashes(np.array([word]))[0])

    for most in (1 << 20, 40):
        monkeypatch.setattr(spelling, "_AT_ONCE", most)
        got = {(int(r), int(h)) for rows, hashes in spelling.neighbour_hashes(symbols) for r, h in zip(rows, hashes)}
        want = set()
        for r, word in enumerate(symbols.tolist()):
            for i in range(10):
                want |= {(r, hashed(word[:i] + [s] + word[i:])) for s in range(spelling.SYMBOLS)}
                if i < 9:
                    want |= {(r, hashed(word[:i] + [s] + word[i + 1 :])) for s in range(spelling.SYMBOLS)} | {(r, hashed(word[:i] + word[i + 1 :]))}
        assert got == want
