"""Phrases against counts of every run of words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from loomwork.llm import collocations
from tests.llm.helpers import corpus, frame


def plain_phrases(rows, least, share, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, seen in counts.items():
        ranked = []
        frequent = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(100 * b >= share * a for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def woven_rows():
    """Made-up texts from few words with set phrases, in three languages and without one."""
    rng = random.Random(8)
    words = ["a", "B", "é", "ab", "Ünd", "x'y", "-", "10", "the", "of"]
    fixed = ["New York City", "as a matter of", "b é b é b", "the  of"]
    rows = []
    for k in range(120):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\n", " "]) for p in parts)
        rows.append((k, text, rng.choice(["en", "de", "und", None]), "s", None, "a", "b"))
    return rows + rows[:30]


def test_phrases_match_counts(spark):
    for rows, least, top in ((woven_rows(), 5, 2000), (woven_rows(), 12, 7), (corpus(), 3, 2000)):
        found = collocations.best_phrases(frame(spark, rows), least=least, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_phrases(rows, least, 80, top)


def test_counts_hold_when_counters_are_shared(spark, monkeypatch):
    rows = woven_rows()
    full = {tuple(r) for r in collocations.phrase_counts(frame(spark, rows), 5).collect()}
    monkeypatch.setattr(collocations, "frequent_slots", lambda *_: np.full(1 << 25, 255, np.uint8))
    assert {tuple(r) for r in collocations.phrase_counts(frame(spark, rows), 5).collect()} == full


def test_no_texts_have_no_phrases(spark):
    assert collocations.best_phrases(frame(spark, [])).count() == 0
    assert collocations.best_phrases(frame(spark, [(1, None, None, None, None, None, None), (2, " .,", "en", None, None, None, None)])).count() == 0
