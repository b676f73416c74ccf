"""Line, near-duplicate and substring removal against brute force."""

from loomwork.llm.components import components
from loomwork.llm.idfilter import key_filter
from loomwork.llm.line_dedup import candidates as line_candidates
from loomwork.llm.line_dedup import place_slot, repeated_lines, without_repeated_lines
from loomwork.llm.near_dedup import SIGNATURE, candidates, near_duplicates, without_near_duplicates
from loomwork.llm.substring_dedup import remove_repeats
from tests.llm.helpers import WORD, corpus, frame


def ordered():
    """Each document once, by doc_id, the one without an id last."""
    rows = {(r[0], r[1]) for r in corpus()}
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))


def test_repeated_lines_match_brute_force(spark):
    seen, expected = [], {}
    for doc_id, text in ordered():
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            words = set(WORD.findall(line))
            if words:
                if any(len(words & x) >= 0.75 * len(words | x) for x in seen):
                    gone.append(k)
                seen.append(words)
        expected[doc_id] = gone
    found = repeated_lines(frame(spark)).collect()
    assert len(found) == len(corpus())
    assert {r.doc_id: r.removed for r in found} == expected
    assert any(expected.values())


def test_short_lines_are_compared(spark):
    rows = [(1, "All rights reserved.\nRead more\na b c d"), (2, "Read more\nsomething new\n\nAll rights reserved."), (3, "more\na b c\nRead"), (4, "Read\nRead less")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed for r in found} == {1: [], 2: [0, 3], 3: [1], 4: [0]}


def test_a_search_that_stopped_early_goes_on_for_its_line_and_word_only(spark):
    # Made-up lines of four words that all offer the word 7 and have equal sketches.
    firsts = spark.createDataFrame([(k, 0, 4, [7], 1, 0) for k in range(7)], "id long, line int, n int, rarest array<int>, low long, high long")
    found = line_candidates(firsts, 0.75, 4).collect()
    assert {(r.later.id, r.word) for r in found if r.earlier is None} == {(4, 7), (5, 7), (6, 7)}
    assert {(r.later.id, r.earlier.id) for r in found if r.earlier} == {(a, b) for a in range(7) for b in range(max(0, a - 4), a)}
    asking = key_filter(firsts.where("id = 6"), "id", place_slot(firsts.id, firsts.line))
    rest = line_candidates(firsts, 0.75, None, asking).collect()
    assert sorted((r.later.id, r.earlier.id) for r in rest) == [(6, k) for k in range(6)]


def test_cut_documents_keep_their_columns(spark):
    docs = frame(spark)
    rest = without_repeated_lines(docs)
    assert rest.columns == docs.columns
    texts = {r.doc_id: r for r in rest.collect()}
    assert texts[None] is not None if None in texts else True
    assert all(r.n_chars == len(r.text) for r in texts.values() if r.text and r.doc_id is not None)
    assert without_repeated_lines(frame(spark, [])).count() == 0


def test_near_duplicates_match_brute_force(spark):
    sets = {}
    for doc_id, text in ordered():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = [i for i in sets if i is not None]
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in ids):
            break
    found = near_duplicates(frame(spark)).collect()
    assert len(found) == len(corpus())
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        if r.doc_id is not None:
            assert (r.component_id, r.kept) == (root[r.doc_id], root[r.doc_id] == r.doc_id)
    kept = {r.doc_id for r in without_near_duplicates(frame(spark)).collect()}
    assert kept == {None, *root.values()}
    assert near_duplicates(frame(spark, [])).count() == 0


def test_a_text_between_two_groups_keeps_its_links_to_both(spark):
    # Made-up signatures: twelve near copies of the last text differ from it in 8 components each, one other text in 12.
    middle = bytes(range(SIGNATURE))
    changed = lambda places: bytes(200 if k in places else c for k, c in enumerate(middle))
    near = [(i, changed(range(8 * i, 8 * i + 8))) for i in range(12)]
    rows = [*near, (50, changed(range(0, SIGNATURE, 8))), (99, middle)]
    pairs = candidates(spark.createDataFrame(rows, "id long, signature binary"), 0.75).collect()
    assert {p.a for p in pairs if p.b == 99} == {*range(12), 50}


def test_repeated_strings_match_brute_force(spark):
    seen, expected = set(), {}
    for doc_id, text in ordered():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        expected[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    found = remove_repeats(frame(spark)).collect()
    assert len(found) == len(corpus())
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert remove_repeats(frame(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(200, 201), (201, 200), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100 + k: 100 for k in range(30)} | {200: 200, 201: 200}
