"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np

from laketrail.llm import spelling
from laketrail.llm.spelling import spelling_variants, words_in


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts, min_length=5, min_count=3):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = Counter()
    for w, n in counts.items():
        words[w.translate(lower)] += n
    words = {w: n for w, n in words.items() if len(w) >= min_length and n >= min_count}
    near = {w: sorted((-words[v], v) for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * n else None for w, n in words.items()}
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return sorted(rows)


def test_spelling_variants(monkeypatch, spark, odd_documents, no_documents):
    # Made up for the test: misspelt words, long runs of one letter, letters beyond ASCII.
    draw = np.random.default_rng(3)
    words = ["colour", "color", "colours", "Garden", "gärden", "ÉCOLE", "école", "écoles", "aaaaab", "aaaab", "bbbbb", "x" * 300, "x" * 299, "y" + "x" * 299, "÷×÷×÷"]
    texts = [" ".join(draw.choice(words, 60, p=np.arange(1, 16) / 120)) for _ in range(12)] + ["chain " * 3 + "chair " * 7 + "choir " * 15 + "cheir " * 40, None, "", "?!"]
    made = spark.createDataFrame([(t, "a", "b") for t in texts], "text string, word string, n string")
    assert sorted(map(tuple, spelling_variants(words_in(made)).collect())) == expected(texts)
    monkeypatch.setattr(spelling, "FILTER_BYTES", 64)  # nearly every edit passes so small a filter
    assert sorted(map(tuple, spelling_variants(words_in(made)).collect())) == expected(texts)
    monkeypatch.undo()
    assert sorted(map(tuple, spelling_variants(words_in(odd_documents)).collect())) == expected([r.text for r in odd_documents.select("text").collect()])
    assert spelling_variants(words_in(no_documents)).count() == 0
