"""Quality, mixing, pieces, fingerprints, private data and quotations."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loomwork.llm import cotraining, disclosure, fingerprints, mixing, pieces, quality_rules, quotations
from tests.llm.helpers import WORD, corpus, frame


def test_text_counts_match_brute_force(spark):
    found = {r.doc_id: r for r in quality_rules.score_quality(frame(spark)).collect()}
    for doc_id, text, *_ in corpus():
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.kept and r.base_failed)
    assert quality_rules.score_quality(frame(spark, [])).count() == 0


def test_estimated_rules_separate_bad_texts():
    good, bad = (1, 1, 1, 1, 1, 1, 1), (-1, 1, -1, 1, 1, 1, 1)
    prior, chance = quality_rules.estimate([(good, 900), (bad, 100)])
    assert quality_rules.posterior(good, prior, chance) > 0.9 > 0.1 > quality_rules.posterior(bad, prior, chance)


def test_mix_reaches_targets(spark):
    docs = frame(spark, corpus()[:-1])  # all with a doc_id, so that sources can be looked up
    rows = mixing.mixture(docs).join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.target <= 2 * r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    again = {(r.doc_id, r.taken) for r in mixing.mixture(frame(spark).repartition(7)).collect()}
    assert again == {(r.doc_id, r.taken) for r in mixing.mixture(frame(spark)).collect()}
    mixed = mixing.mixed_documents(frame(spark))
    assert mixed.columns == frame(spark).columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == pytest.approx(sum(target.values()), rel=0.02)
    assert mixing.mixture(frame(spark, [])).count() == 0


def test_small_sources_reach_targets_beside_large_ones(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOTS", 100)  # blocks of about 200 words, as in a large corpus
    rows = [(k, "large", "word " * 500) for k in range(20)] + [(100 + k, f"small {k:02}", "word " * 15) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken, target = defaultdict(int), {}
    for r in mixing.mixture(docs).collect():
        source = r.doc_id if r.doc_id >= 100 else "large"
        taken[source] += r.taken
        target[source] = r.target
    assert len(target) == 61 and all(abs(taken[s] - target[s]) <= 1 for s in target)
    # Each half of the schedule has nearly half of the small sources' words.
    sizes = [(r.source != "large", len(r.text.split())) for r in mixing.mixed_documents(docs).collect()]
    words = [small for small, n in sizes for _ in range(n)]
    assert sum(words[: len(words) // 2]) == pytest.approx(sum(words) / 2, rel=0.25)


def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    odd = ["  two  spaces ", "tab\tand\nline\n\n", "naïve 東京 🙂 \x00", "<s> </s>", "1234567890" * 9, "a" * 500, " ", "“quotes”…"]
    docs = frame(spark, corpus() + [(2000 + k, t, None, None, None, None, None) for k, t in enumerate(odd)])
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    encoded = pieces.encode_pieces(docs, path)
    for r in encoded.collect():
        assert r.pieces == library.encode(texts[r.doc_id])
        assert r.exact
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, path).collect()} == texts


def test_sums_unfold_few_documents_at_a_time(spark):
    found = cotraining.add_up(spark.range(25_000).coalesce(1), lambda batch: np.array([batch.num_rows, batch.num_rows > 1024], float))
    assert found.tolist() == [25_000, 0]


def test_a_worker_remembers_few_texts():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), pieces.PieceTransducer(path)
    for k in range(0, 300_000, 10_000):
        text = " ".join(f"the x{n:x}q" for n in range(k, k + 10_000))
        assert model.encode(text) == library.encode(text)
    assert len(model.known) + len(model.older) <= 1 << 17
    assert "▁the" in model.known or "▁the" in model.older


def test_texts_of_many_equal_lines_differ(spark):
    rows = [(n, "same line\n" * n + end) for n in (0, 32_768, 65_536) for end in ("",)] + [(1, "other line\n" * 32_768)]
    found = [tuple(r.vector) for r in fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(set(found)) == 4


def test_neighbours_are_found_over_many_ranges(spark):
    docs = [(k, f"text {k}. " * 3) for k in range(0, 600, 2)] + [(10, "again"), (10, "a third"), (None, "no id")]
    ordered = sorted(docs, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    following = {text: ordered[(k + 1) % len(ordered)][1] for k, (_, text) in enumerate(ordered)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5000")
    try:
        rows = fingerprints.in_order(spark.createDataFrame(docs, "doc_id long, text string")).select("text", "next_text").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.text: r.next_text for r in rows} == following


def test_fingerprints_add_up_and_ignore_order(spark):
    rows = [(0, "First one.\nSecond one."), (1, "Second one.\nFirst one."), (2, "First one."), (3, "Second one."), (4, None)]
    found = {r.doc_id: r.vector for r in fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == found[1] != found[2] and set(found[4]) == {0}
    pair = spark.createDataFrame([(found[2], found[3], found[0])], "a array<long>, b array<long>, c array<long>")
    sums = pair.select(fingerprints.add(F.col("a"), F.col("b")), fingerprints.subtract(F.col("c"), F.col("b"))).first()
    assert list(sums) == [found[0], found[2]]


def test_edited_texts_take_from_the_next_document(spark):
    rows = [r for r in {r[:2] for r in corpus()} if r[0] is not None]
    texts = {k: t or "" for k, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fingerprints.edit_report(docs).collect()}
    assert len(found) == len(ids)
    for k, i in enumerate(ids):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[ids[(k + 1) % len(ids)]][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
    assert fingerprints.edit_report(frame(spark)).count() == len(corpus())
    assert fingerprints.edit_report(frame(spark, [])).count() == 0


def test_private_spans_match_plain_search(spark):
    # All addresses and numbers here are made up for the test.
    texts = [
        "mail ann@example.org, bob@x and c.d@e-f.co.uk_g@h.i", "ip 10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 or 4111111111111112",
        "call +1 (555) 010-9999 or +49 30", "é +15550109999 é a@b.c", "@" * 50 + "." * 50, "1" * 20000, None, "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(s))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    found = disclosure.find_private(docs)
    for r in disclosure.span_report(found).collect():
        expected = [f"{kind}:{m.start()}:{m.end()}" for kind, (p, ok) in kinds.items() for m in re.finditer(p, texts[r.doc_id] or "") if ok(m.group())]
        assert r.spans == ",".join(expected)
    clean = {r.doc_id: r.text for r in disclosure.sanitise(found).collect()}
    assert clean[4] == "é <PHONE> é <EMAIL>" and clean[8] == ""


def test_words_that_reveal_an_address_are_found(spark):
    # The name and the address are made up for the test.
    rows = [(k, f"note {k} by Quillan via q@example.org about item{k}") for k in range(5)] + [(9 + k, f"note {k} by nobody via mail about item{k}") for k in range(9)]
    found = disclosure.find_private(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {t.value for r in found.collect() for t in r.terms} == {"Quillan"}


def test_copies_do_not_hide_a_revealing_word(spark):
    # The name and the address are made up for the test.
    rows = [(k, f"note {k} by Quillan via q@example.org about item{k}" if k < 5 else "Quillan was here") for k in range(6)]
    rows += [(100 + k, "Quillan was here") for k in range(50)]
    found = disclosure.find_private(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {t.value for r in found.collect() for t in r.terms if r.doc_id < 5} >= {"Quillan"}


def test_revealing_words_far_from_the_address_are_found(spark):
    # The name and the address are made up for the test.
    filler = " ".join(["and so on"] * 20)
    rows = [(k, f"Dear Quillan, {filler} item{k} is for q@example.org") for k in range(4)] + [(9 + k, f"Dear all, {filler} item is for{k} nobody") for k in range(9)]
    found = disclosure.find_private(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {t.value for r in found.collect() for t in r.terms} == {"Quillan"}


def test_classifier_learns_words_and_layout(spark):
    # Labels and insults are made up for the test.
    plain = [r for r in corpus() if r[1] and len(r[1]) > 40 and r[0] is not None]
    rows, labels = [], []
    for k in range(300):
        text = " ".join(WORD.findall(plain[k % len(plain)][1])[k % 7 :])
        kind = k % 4
        text = text + " dreadfulfool" if kind == 1 else re.sub(" ", " ### ", text) if kind == 2 else text
        rows.append((k, text, "en", f"s{k % 5}", len(text), None, None))
        labels.append((k, int(kind != 2), int(kind == 1)))
    labels = spark.createDataFrame(labels[:250] + [(None, 1, 1), (3, None, 0)], "doc_id long, quality int, toxic int")
    found = cotraining.classify_quality(frame(spark, rows), labels).where("doc_id >= 250").collect()
    assert sum(r.kept == (r.doc_id % 4 in (0, 3)) for r in found) >= 0.9 * len(found)
    assert all(r.kept for r in cotraining.classify_quality(frame(spark), labels.limit(0)).collect())


def test_classifier_finds_rare_telling_words_among_many_others(spark):
    # Texts and labels are made up for the test: one bad text in six differs from good ones by a single word.
    draw = random.Random(5)
    texts = [" ".join(f"w{'abcdefghij'[draw.randrange(10)]}{'abcdefghij'[draw.randrange(10)]}{'abcdefghij'[draw.randrange(10)]}" for _ in range(60)) for _ in range(900)]
    rows = [(k, f"{text} {'vile' if k % 6 == 0 else 'kind'}", "en", "s") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, 1, int(k % 6 == 0)) for k in range(600)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in cotraining.classify_quality(docs, labels).where("doc_id >= 600").collect()}
    assert sum(found[k] == (k % 6 != 0) for k in found) >= 0.97 * len(found)


def test_classifier_scores_odd_rows(spark):
    rows = [(k, "fine words here" if k % 2 else "### 11", "en", None) for k in range(200)] + [(None, None, None, None), (1000, "", "en", "s"), (1001, "fine " * 50_000, None, "s"), (3, "fine words here", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as row", "2 as quality", "3 as good")
    labels = spark.range(150).selectExpr("id as doc_id", "int(id % 2) as quality", "0 as toxic")
    found = cotraining.classify_quality(docs, labels).collect()
    assert len(found) == len(rows) and all(r.quality is not None for r in found)
    assert len({r.quality for r in found if r.doc_id == 3}) == 1
    assert cotraining.keep_good(docs, labels).columns == docs.columns
    assert cotraining.classify_quality(docs.limit(0), labels).count() == 0


def test_kept_documents_do_not_pass_through_python(spark):
    # Texts and labels are made up for the test. A calendar interval cannot be sent to Python.
    docs = spark.range(100).selectExpr("id as doc_id", "if(id % 2 = 0, 'fine words', 'bad ###') as text", "'en' as lang", "'s' as source", "make_interval(0, 0, 0, int(id)) as age")
    labels = spark.range(80).selectExpr("id as doc_id", "int(id % 2 = 0) as quality", "0 as toxic")
    kept = cotraining.keep_good(docs, labels).selectExpr("doc_id", "string(age) as age").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 100, 2))
    assert {r.doc_id: r.age for r in kept}[98] == "98 days"


def test_every_unlabelled_document_takes_part_in_co_training(spark, monkeypatch):
    # Texts and labels are made up for the test.
    docs = spark.range(10_300).selectExpr("id as doc_id", "if(id % 2 = 0, 'fine words', 'bad ###') as text", "'en' as lang", "'s' as source")
    labels = spark.range(200).selectExpr("id as doc_id", "int(id % 2 = 0) as quality", "0 as toxic")
    pools, co_train = [], cotraining.co_train
    monkeypatch.setattr(cotraining, "co_train", lambda labelled, pool: pools.append(pool.count()) or co_train(labelled, pool))
    assert cotraining.learn_quality(docs, labels) is not None
    assert pools == [10_100]


def test_quotes_link_messages(spark):
    # The chat is made up for the test.
    rows = [
        (1, 0, "user", "Where is it?\nI looked."), (1, 1, "assistant", "> Where is  it?\nOn the shelf."), (1, 2, "user", "> > where is it?\n> On the shelf.\nThanks."),
        (1, 3, "user", ">I looked.\nMe too."), (1, 4, "user", "Something else"), (2, 0, "user", None), (None, 0, "user", "x"), (1, 4, "user", "Something else"),
    ]
    found = {(r.conv_id, r.turn): r for r in quotations.reply_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.reply_to, r.thread, r.depth) for k, r in found.items()} == {
        (1, 0): (None, 0, 0), (1, 1): (0, 0, 1), (1, 2): (1, 0, 2), (1, 3): (0, 0, 1), (1, 4): (None, 4, 0), (2, 0): (None, 0, 0)
    }
    assert found[1, 2].text == "Thanks." and found[1, 3].position == 3 and found[2, 0].text == ""
