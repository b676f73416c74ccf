"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated without labels.

Each rule looks at one trait of a text and votes good, bad, or not at all. Expectation-maximisation over the counts of
vote patterns finds how often each rule is right; a document's posterior probability of being good then decides,
instead of the demand that it passes every rule. There are at most 3 ** len(RULES) patterns, whatever the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

# name: (value that a text of running prose stays under, value from which it speaks against the text, expression)
RULES = {
    "symbols": (0.02, 0.10, "n_symbols / n_words"),
    "capitals": (0.15, 0.60, "n_capitals / n_letters"),
    "odd_marks": (0.10, 0.40, "n_marks / n_words"),
    "bare_words": (0.10, 0.25, "n_bare / n_words"),
    "repeats": (0.15, 0.40, "n_repeat_words / n_words"),
    "same_lines": (0.05, 0.30, "n_dup_lines / n_lines"),
    "word_length": (12.0, 20.0, "word_chars / n_words"),
}

# Probability of a rule's vote among good and among bad texts. Bad texts are bad in different ways, so most rules speak
# for most of them too.
BELIEF = {1: (0.98, 0.65), -1: (0.02, 0.35)}


def once(row: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions may use many times but that are computed once for each row."""
    made = F.explode(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))).alias("_made")
    return row.select("*", made).select("*", "_made.*").drop("_made")


def text_traits(docs: DataFrame) -> DataFrame:
    """Count words, symbols, repeated lines and repeated word sequences of whole texts.

    A word in a window of three words that occurs twice or more in the text counts as repeated. Windows are sorted by
    hash with their position in the low bits, so equal windows become neighbours.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = once(docs.select("doc_id", text.alias("text")), words=F.filter(F.split("text", SPACE), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = once(
        rows, lines=lines, hashes=F.transform("words", lambda w: F.xxhash64(w)), n_words=F.size("words").cast("long"),
        word_chars=F.length(F.regexp_replace("text", SPACE, "")).cast("long"),
        n_symbols=(F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long"),
        n_letters=F.length(F.regexp_replace("text", r"\P{L}+", "")), n_capitals=F.length(F.regexp_replace("text", r"\P{Lu}+", "")),
        n_bare=F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])[^\p{L}\x20\x09-\x0D]++(?![^\x20\x09-\x0D])")),
        n_marks=F.regexp_count("text", F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]{2}")),
    ).drop("text", "words")
    # Position bits: enough for the text's words, so the rest of the hash stays as wide as it can.
    rows = once(rows, bits=F.length(F.bin("n_words")))
    window = "xxhash64(h, hashes[i + 1], hashes[i + 2])"
    places = f"sort_array(transform(slice(hashes, 1, greatest(size(hashes) - 2, 0)), (h, i) -> shiftleft(shiftright({window}, bits), bits) | i))"
    rows = once(rows, places=F.expr(places))
    twin = "shiftright(p, bits) = shiftright(places[i {0} 1], bits)"
    again = f"filter(places, (p, i) -> (i > 0 and {twin.format('-')}) or (i < size(places) - 1 and {twin.format('+')}))"
    rows = once(rows, again=F.expr(f"sort_array(transform({again}, p -> p & (shiftleft(1L, bits) - 1)))"))
    covered = "aggregate(transform(again, (p, i) -> if(i < size(again) - 1, least(3L, again[i + 1] - p), 3L)), 0L, (a, x) -> a + x)"
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"), F.size("lines").alias("n_lines"), "n_letters", "n_capitals", "n_marks", "n_bare",
    )


def votes(traits: DataFrame) -> DataFrame:
    """Add one column per rule: 1 speaks for the text, -1 against it, 0 abstains."""
    def vote(good: float, bad: float, value: str) -> Column:
        value = F.coalesce(F.try_divide(*value.split(" / ")), F.lit(0.0))
        return F.when(value >= bad, -1).when(value < good, 1).otherwise(0)

    return once(traits, **{f"vote_{name}": vote(*rule) for name, rule in RULES.items()})


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the share of good texts and, for each rule and vote, the vote's probability among good and among bad texts.
    A rule that abstains says nothing. BELIEF, what is held of a rule before any text is seen, counts as much as a
    twentieth of the texts; it also settles which of the two classes is called good.
    """
    texts = sum(n for _, n in patterns)
    weight = 1 + texts / 20
    prior, chance = 0.8, [BELIEF] * len(RULES)
    for _ in range(rounds):
        good_texts = 0.8 * weight
        counts = [{v: [weight * p for p in BELIEF[v]] for v in BELIEF} for _ in RULES]
        for pattern, n in patterns:
            good = n * posterior(pattern, prior, chance)
            good_texts += good
            for rule, vote in zip(counts, pattern):
                if vote:
                    rule[vote][0] += good
                    rule[vote][1] += n - good
        prior = good_texts / (texts + weight)
        chance = [{v: tuple(rule[v][k] / (rule[1][k] + rule[-1][k]) for k in (0, 1)) for v in rule} for rule in counts]
    return prior, chance


def posterior(pattern: tuple[int, ...], prior: float, chance: list[dict[int, tuple[float, float]]]) -> float:
    """Probability that a text with these votes is good."""
    odds = math.log(prior / (1 - prior)) + sum(math.log(rule[v][0] / rule[v][1]) for rule, v in zip(chance, pattern) if v)
    return 1 / (1 + math.exp(-odds))


def score_quality(docs: DataFrame, threshold: float = 0.5, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """Judge every document of `docs` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words,
    base_failed (fewer than `least_words` words, or over `most_repeated` percent of them repeated), the rules' votes, the
    posterior `quality`, and kept: not base_failed and quality at least `threshold`. A null text counts as empty and
    fails; repeated rows and null doc_ids are judged like any other. Accuracies are estimated over the documents that
    pass the base check.
    """
    names = [f"vote_{name}" for name in RULES]
    judged = votes(text_traits(docs))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed).checkpoint()
    counted = judged.where("not base_failed").groupBy(*names).count().collect()
    prior, chance = estimate([(tuple(row[:-1]), row[-1]) for row in counted])
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, rule in zip(names, chance):
        for vote, (good, bad) in rule.items():
            odds = odds + F.when(F.col(name) == vote, math.log(good / bad)).otherwise(0.0)
    judged = judged.withColumn("quality", 1 / (1 + F.exp(-odds)))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *counts, (~F.col("base_failed") & (F.col("quality") >= threshold)).alias("kept"), "quality", *names)
