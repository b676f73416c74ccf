"""Made-up rows for the tests of the llm package: copies, near copies, shared lines and odd rows."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, twin string, row string"


def corpus():
    """Invented documents; the last columns have names that operators might use themselves."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = ["\n".join(line(rng.randint(3, 25)) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    shared = line(60)
    for k in range(0, 60, 3):
        copy = texts[k].split(" ")
        copy[len(copy) // 2] = "changed"
        texts += [" ".join(copy), texts[k].upper() if k % 2 else texts[k], f"{line(15)}\n{shared}\n{line(9)}"]
    texts += [None, "", "  \n\t ", "one", "one", "two words", "é" * 300, "ab " * 400, "x" * 3000, line(4000)]
    rows = [(k * 7 % 1000, t, "en", f"s{k % 4}" if k % 9 else None, None if t is None else len(t), "a", "b") for k, t in enumerate(texts)]
    return [*rows, rows[5], (None, texts[1], None, None, 3, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(corpus() if rows is None else rows, SCHEMA)
