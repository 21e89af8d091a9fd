"""Spelling variants against a plain comparison of all words, on words made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from precinct.llm import spelling

from .conftest import frame, words


def _edited(draw: random.Random, word: str) -> str:
    k = draw.randrange(len(word))
    return draw.choice([word[:k] + word[k + 1:], word[:k] + draw.choice("aeéz") + word[k:], word[:k] + draw.choice("osñ") + word[k + 1:]])


@pytest.fixture(scope="module")
def misspelt():
    """Texts with frequent words, rarer edits of them and edits of edits, in both cases."""
    draw = random.Random(8)
    base = [w + "ation" for w in words(draw, 40)] + ["Überweg", "aaaaaa", "x" * 3000]
    out: list[str | None] = []
    for word in base:
        once = _edited(draw, word)
        for form, n in ((word, draw.randint(30, 190)), (once, draw.randint(5, 36)), (_edited(draw, once), draw.randint(3, 7))):
            out += [f"{form.upper() if draw.random() < 0.2 else form}, 12 short!"] * n
    out += ["a wonderful sight"] * 200 + ["wonderfull"] * 26 + ["wonderfull, wonderfulll"] * 5
    return [*out, None, "", "123 --", out[0]]


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _plain(texts: list[str | None]) -> dict:
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 6)
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark, misspelt):
    rows = spelling.spelling_variants(frame(spark, misspelt)).collect()
    want = _plain(misspelt)
    assert len(rows) == len(want)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert any(f and want[f][0] for f, *_ in want.values()), "a chain of two forms"


@pytest.mark.parametrize("classes", [2, 5])
def test_split_blocks_find_the_same_words(spark, misspelt, classes):
    counts = spelling.count_words(frame(spark, misspelt)).cache()
    whole = {tuple(r) for r in spelling.near_words(counts).collect()}
    assert {tuple(r) for r in spelling.near_words(counts, block=3, classes=classes).collect()} == whole
    assert whole


def test_texts_without_words_have_no_variants(spark, no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0
    assert spelling.spelling_variants(frame(spark, [None, "", "12 !?", "abc"])).count() == 0


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(spelling.ts, "BLOCK_BYTES", 5)
    found = Counter()
    for word, n in spelling._word_counts("Añade añade (word) WORD ".encode() * 3):
        found[word.decode("latin-1")] += n
    assert found == {"añade": 6, "word": 6}
