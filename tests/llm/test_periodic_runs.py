"""Periodic runs against a plain search of all periods."""

import hashlib
import random

from loomwork.llm.periodic_runs import collapse_runs, find_runs, run_report
from tests.llm.helpers import WORD, corpus, frame


def plain_runs(words):
    """All (start, period, length), found period by period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((start, q, length) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping_texts():
    """Made-up texts with loops of many lengths, nested, at either end, side by side and in neighbouring rows."""
    rng = random.Random(3)
    texts = ["a " * n for n in (5, 6, 7, 40, 1000)] + ["a b " * 3, "a b " * 4, "a b " * 3 + "a", "a b c " * 200, "a b c " * 200]
    for _ in range(150):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))]
        for _ in range(rng.randint(1, 3)):
            part = [rng.choice("abxyz") * rng.randint(1, 2) for _ in range(rng.choice([1, 2, 3, 5, 8, 17, 31, 64, 100]))]
            times = rng.randint(2, 7)
            words += (part * times)[: len(part) * times - rng.randint(0, len(part) - 1)]
            words += [rng.choice("abcdefgh") for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return [*texts, "a a a a a a a", "é é é é é é"]


def test_runs_match_plain_search(spark):
    texts = looping_texts()
    rows = [*corpus(), *((2000 + k, t, "en", None, len(t), None, None) for k, t in enumerate(texts))]
    found = find_runs(frame(spark, rows))
    expected = sorted((str(doc_id), text or "", plain_runs(WORD.findall(text or ""))) for doc_id, text, *_ in rows)
    assert sorted((str(r.doc_id), r.text, [tuple(x) for x in r.runs]) for r in found.collect()) == expected
    short = {str(r.doc_id) + r.text for r in collapse_runs(found).collect()}
    assert short == {i + collapsed(WORD.findall(t), runs) for i, t, runs in expected}


def test_report_names_longest_run(spark):
    rows = [(1, "x a a a a a a b b b b b b y"), (2, "a b c"), (3, None)]
    report = {r.doc_id: r for r in run_report(find_runs(spark.createDataFrame(rows, "doc_id long, text string"))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[1])[1:] == (2, 1, 6, 1, 6000, digest("1,6,1\n7,6,1\n"), digest("x a b y"))
    assert tuple(report[2])[1:] == (0, None, None, None, None, digest(""), digest("a b c"))
    assert tuple(report[3])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert run_report(find_runs(frame(spark, []))).count() == 0
