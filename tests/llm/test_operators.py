"""The corpus operators against brute force on small rows. All texts and personal data here are made up for the tests."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import anchors, decontaminate, near_copies, neighbours, page_text, partenum, personal_data, repeated_passages, repeated_strings

DOCS = "doc_id long, text string, window string, set_id string"


def table(spark, rows):
    """Documents with further columns whose names an operator uses itself."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    passage = rng.choices(words, k=60)
    rows = [None, "", "  \n ", "one", "one", "One two"]
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([20, 60, 200]))
        rows.append(" ".join(text))
        for edits in (0, 1, 3, 8, 20):
            copy = list(text)
            for k in rng.sample(range(len(copy)), min(edits, len(copy))):
                copy[k] = rng.choice(words)
            rows.append(" ".join(copy))
        rows.append(" ".join(text[:10] + passage + text[10:]))
    rng.shuffle(rows)
    return list(enumerate(rows))


def groups_by_brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if i < j and both and 100 * both >= percent * either and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_match_all_pairs(spark, texts):
    found = near_copies.near_copies(table(spark, texts), words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(texts, 4, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_that_just_link_share_a_signature(percent):
    rng = np.random.default_rng(1)
    for size in [1, 2, 3, 5, 7, 10, 20, 40, 100, 300, 1000] * 5:
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        less = int(len(a) * (100 - percent) / 100)
        b = np.sort(rng.permutation(a)[: len(a) - less])
        if not less:
            assert near_copies.set_id(a) == near_copies.set_id(b)
        elif percent * len(a) <= 100 * len(b):
            assert np.intersect1d(partenum.signatures(a, percent), partenum.signatures(b, percent)).size


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_that_just_link_share_a_fine_signature_that_neither_can_spare(percent):
    """Whatever the order of signatures, here by their value, each set may leave out its last ones."""
    rng = np.random.default_rng(3)

    def needed(own):
        signed, rooms = partenum.fine_signatures(own, percent)
        kept = [np.sort(signed[rooms == r])[: np.count_nonzero(rooms == r) - (int(r) & 0xFFFFFFFF)] for r in np.unique(rooms)]
        return np.concatenate(kept)

    for size in [7, 10, 20, 40, 100, 300, 1000] * 20:
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64)) * np.uint64(2)
        changed = int(len(a) * (100 - percent) / (100 + percent))
        b = np.sort(np.concatenate([rng.permutation(a)[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64) * np.uint64(2) + np.uint64(1)]))
        if changed:
            assert np.intersect1d(needed(a), needed(b)).size
            assert np.intersect1d(partenum.signatures(a, percent), partenum.signatures(b, percent)).size


def test_sketch_never_overrates_a_difference():
    rng = np.random.default_rng(2)
    for m, n, common in [(3, 900, 2), (100, 120, 90), (50, 50, 50), (1000, 10, 0)]:
        x = rng.integers(0, 1 << 63, m + n, dtype=np.uint64)
        a, b = np.unique(x[:m]), np.unique(np.concatenate([x[:common], x[m : m + n - common]]))
        assert near_copies.sketch_distance(near_copies.sketch(a), near_copies.sketch(b)) <= len(np.setxor1d(a, b))


def test_repeated_passages_match_a_plain_search(spark, texts):
    first, expected = {}, {}
    for i, text in texts:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i] = (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = repeated_passages.without_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.kept) for r in found} == expected


def without_repeated_strings_by_brute_force(rows, length):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone.update(range(k, k + length))
            seen.add(data[k : k + length])
        expected[i] = (len(data), bytes(b for k, b in enumerate(data) if k not in gone))
    return expected


@pytest.mark.parametrize("bucket", [1000, 1])
def test_repeated_strings_match_a_plain_search(spark, texts, monkeypatch, bucket):
    monkeypatch.setattr(repeated_strings, "BUCKET", bucket)
    odd = ["a" * 400, "ab" * 300, "é" * 130, "x" + "é" * 130, "b" * 100, "b" * 99, texts[-1][1]]
    rows = texts + list(enumerate(odd, len(texts)))
    found = repeated_strings.without_repeated_strings(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == without_repeated_strings_by_brute_force(rows, 100)


def test_repeated_strings_across_chunks_of_a_long_text(spark):
    rng = random.Random(4)
    part = "".join(rng.choices("abcdefgh ", k=3000))
    rows = [(1, part + "".join(rng.choices("abcdefgh ", k=anchors.CHUNK - 4500)) + part), (2, "z" + part)]
    found = {r.doc_id: r for r in repeated_strings.without_repeated_strings(table(spark, rows)).collect()}
    assert [tuple(s) for s in found[1].spans] == [(len(rows[0][1]) - 3000, len(rows[0][1]))]
    assert bytes(found[2].kept) == b"z"


def test_repeated_strings_of_rows_without_a_key_or_with_the_same_one(spark):
    rng = random.Random(5)
    one, other = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    rows = [(None, one), (1, one), (1, one), (1, other), (2, other)]
    found = repeated_strings.without_repeated_strings(table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == sorted([(0, one), (1, one), (1, one), (1, other), (2, "")])


def test_benchmark_overlap_marks_the_copied_words(spark):
    item = " ".join(f"q{k}" for k in range(15))
    items = spark.createDataFrame([("a", item), ("b", "short one"), ("c", None), ("d", "!")], "item_id string, text string")
    docs = table(spark, [(1, f"x {item.upper()} y"), (2, "a Short, ONE!"), (3, None), (4, "q0 q1 q2"), (4, "q0 q1 q2")])
    found = sorted((r.doc_id, r.n_words, r.hits, r["items"]) for r in decontaminate.benchmark_overlap(docs, items).collect())
    assert found == [
        (1, 17, list(range(1, 16)), ["a"]), (2, 3, [1, 2], ["b"]), (3, 0, [], []), (4, 3, [], []), (4, 3, [], []),
    ]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 8))
    x[5] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    for q in range(0, 700, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = sorted(range(700), key=lambda i: (-round(cosine[i], 12), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best
    assert len(found) == 14 * 5


def test_blocks_of_queries_are_never_broadcast(spark):
    vectors = spark.range(300).selectExpr("id AS vec_id", "array(double(id), 1.0D) AS embedding")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    assert len(found.collect()) == 6 * 5
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_main_text_leaves_out_the_template(spark):
    marked = "<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two</p></article><footer>End</footer>"
    plain = [(k, "http://site.example/", f"<div><b>Our shop</b></div><p>Text {k}</p>") for k in range(1, 9)]
    rows = [(0, None, marked), (10, None, None), (11, "x", ""), *plain]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "A & B\nOne two", 10: "", 11: "", **{k: f"Text {k}" for k in range(1, 9)}}


def test_main_text_leaves_out_the_template_within_marked_articles(spark):
    """Made-up pages: a box of the site stands in every article; one article also exists in eight versions."""
    rng = random.Random(4)
    box = "<div class=kasten><p>Read our app</p></div>"
    own = {k: " ".join(rng.choices([f"w{i}" for i in range(500)], k=40)) for k in range(9)}
    rows = [(k, f"http://a.example/{k}", f"<article><p>{own[k]}</p>{box}</article>") for k in range(8)]
    rows += [(20 + k, "http://a.example/v", f"<article><p>{own[8]}</p><p>Version {k}</p></article>") for k in range(8)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        **{k: own[k] for k in range(8)},
        **{20 + k: f"{own[8]}\nVersion {k}" for k in range(8)},
    }


def test_headings_and_paragraphs_of_an_article_stay_however_often_they_recur(spark):
    """Made-up pages: all articles share their title and a sentence, and hold the same box under two names."""
    body = "<h1>Daily news</h1><div><p>Text {0} of</p><p>Read on.</p></div><div class={1}><p>Own {0}</p><p>Box</p></div>"
    pages = [(k, f"http://a.example/{k}", f"<main>{body.format(f'w{k} v{k} u{k}', 'part')}<div id=kasten>Shop</div></main>") for k in range(8)]
    found = page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        k: f"Daily news\nText w{k} v{k} u{k} of\nRead on.\nOwn w{k} v{k} u{k}\nBox" for k in range(8)
    }


@pytest.mark.parametrize("part", ["<a ", "<a '", "<!-", '<a b="'])
def test_unclosed_markup_takes_linear_time(part):
    start = time.process_time()
    page_text.Page("One" + part * 300_000)
    assert time.process_time() - start < 5


def test_main_text_leaves_out_the_menu_of_each_section_of_a_large_host(spark):
    """Made-up pages: twenty sections of one host, each with its own menu on a twentieth of the pages."""
    rows = [(k, f"http://big.example/{k}", f"<div>Section {k % 20}</div><p>Text {k}</p>") for k in range(400)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Text {k}" for k in range(400)}


def test_identifiers_are_learned_from_their_context(spark):
    known = [(k, f"my contact number +49 170 55500{k:02d} thanks") for k in range(10)]
    docs = table(spark, [*known, (20, "my contact number AB-9912345 thanks"), (21, "order of 1234567 screws"), (22, None)])
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s.kind for s in found[3].spans] == ["phone"]
    assert [(s.kind, s.start, s.stop) for s in found[20].spans] == [("id", 18, 28)]
    assert found[21].spans == [] and found[22].spans == []
    assert personal_data.masked("call +49 170 5550000 now", [{"kind": "phone", "start": 5, "stop": 20}]) == "call <PHONE> now"


def test_keys_and_grouped_numbers_are_found_through_a_long_chain(spark):
    """Made-up keys and account numbers: each pattern shares its values with the next one only."""
    rng = random.Random(6)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(4)]
    docs = [f'the token = "{key}" here' for key in keys]
    ibans = [[f"DE{10 + k} 3704 0044 0532 01{n}{k} 00" for k in range(3)] for n in range(6)]
    docs += [f"my phone step{'abcdef'[0]} +49 170 55500{k}0 thanks" for k in range(6)]
    docs += [f"phone step{'abcdef'[0]} {i}, thanks" for i in ibans[0]]
    for n in range(1, 6):
        docs += [f"phone step{'abcdef'[n]} {i}, thanks" for i in ibans[n - 1] + ibans[n][:2]]
        ibans[n] = ibans[n][:2] + ibans[n - 1][:1]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(table(spark, list(enumerate(docs)))).collect()}
    assert [[(s.kind, docs[k][s.start : s.stop]) for s in found[k]] for k in range(4)] == [[("id", key)] for key in keys]
    for k in range(10, len(docs)):
        assert [(s.kind, docs[k][s.start : s.stop]) for s in found[k]] == [("id", docs[k][12:-8])]


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [(1, "a")]).where(F.lit(False))
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    for found in (
        near_copies.near_copies(none),
        repeated_passages.without_repeats(none),
        repeated_strings.without_repeated_strings(none),
        decontaminate.benchmark_overlap(none, items),
        personal_data.find_personal_data(none),
    ):
        assert found.count() == 0
