"""Text operators against brute-force versions, on small tables built here. All texts are made up."""

import random
import re
import tracemalloc
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from welldeck.llm import (fingerprints, html_text, lines, mixing, near_duplicates, pieces, quality, substrings, toxicity,
                          url_filter)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, content string, blocks string"


def words_of(text):
    return re.findall(WORD, text or "")


def corpus():
    """Random texts with copies, near copies, shared passages, repeated lines and odd rows."""
    rng = random.Random(5)
    some = lambda n: [rng.choice("ab ba cd über no-one x y 漢字 e f g h i".split(" ")) + str(rng.randint(0, 30)) for _ in range(n)]
    passage, texts = some(70), []
    for i in range(60):
        words = some(rng.choice([0, 3, 12, 60, 200]))
        if i % 4 == 0:
            at = rng.randint(0, len(words))
            words[at:at] = passage[rng.randint(0, 15):]
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t", "\n"]) for w in words))
    texts += texts[:8] + [t.replace("1", "2", 1) for t in texts[8:16]]
    texts += [None, "", " \n\t ", "one", "line a b\nline c d\nend", "new\nline a b\n\nline c d \nnew", "long " * 30_000]
    rng.shuffle(texts)
    return [(i * 3 - 20, t, "en", None if i % 9 == 0 else f"s{i % 5}", len(t or ""), "x", "y", "z") for i, t in enumerate(texts)]


ROWS = corpus()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def test_repeated_passages(docs):
    first = {}
    for i, text, *_ in sorted(ROWS):
        w = words_of(text)
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = {}
    for i, text, *_ in ROWS:
        w = words_of(text)
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r[0]: tuple(r[1:]) for r in substrings.remove_repeats(docs).collect()}
    assert got == want and any(v[1] for v in want.values())


@pytest.mark.parametrize("least", [1, 3, 8])
def test_repeated_lines(docs, least):
    seen, want = {}, {}
    for i, text, *_ in sorted(ROWS):
        raw = (text or "").split("\n")
        full = [(k, t) for k, x in enumerate(raw) if (t := x.strip(" \t\v\f\r"))]
        gone = set()
        for k in range(len(full)):
            end = next((e for e in range(k, len(full)) if sum(len(words_of(t)) for _, t in full[k:e + 1]) >= least), None)
            if end is not None and seen.setdefault(tuple(t for _, t in full[k:end + 1]), (i, k)) < (i, k):
                gone.update(range(full[k][0], full[end][0] + 1))
        want[i] = None if text is None else "\n".join(x for k, x in enumerate(raw) if k not in gone)
    got = lines.remove_repeated_lines(docs, least)
    assert got.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_short_lines_stay_unless_their_run_is_long(spark):
    rows = [(1, "And.\nfour words stand here\nand four more here\nend"), (2, "And.\nother"),
            (3, "x\nfour words stand here\n\n and four more here\f\nAnd."), (4, "four words stand here\nx")]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: rows[0][1], 2: rows[1][1], 3: "x\nAnd.", 4: rows[3][1]}


def test_letters_at_the_ends_of_lines_count(spark):
    rows = [(1, "un o"), (2, "fun of"), (3, "\fun o\f")]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=1)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: "un o", 2: "fun of", 3: ""}


def test_one_repeated_line_is_enough(spark):
    long = "a long passage that is written as one line " * 8
    rows = [(1, f"first\n{long}\nnext"), (2, f"other\n{long}\nmore"), (3, long), (4, "alone")]
    got = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: rows[0][1], 2: "other\nmore", 3: "", 4: "alone"}


def test_near_duplicate_groups(docs):
    prints = {}
    for i, text, *_ in ROWS:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[k:k + 4]).encode(), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h)) if h else 0
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a], changed = root[b], True
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in got} == {i: (prints[i], root[i]) for i in prints}
    kept = near_duplicates.keep_one_per_group(docs.union(docs.where("doc_id < 0")))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(root.values()))


def test_dense_group_is_linked_in_blocks(spark, monkeypatch):
    from welldeck.llm import hamming
    monkeypatch.setattr(hamming, "BUCKET", 20)
    prints = [1 << a | 1 << b for a in range(20) for b in range(a, 20)]
    edges = hamming.links_within(spark.createDataFrame([(p,) for p in prints], "fp long"), 4)
    from welldeck.llm.components import connected_components
    rows = connected_components(edges).collect()
    assert {r["node"] for r in rows} == set(prints) and {r["root"] for r in rows} == {min(prints)}


@pytest.mark.parametrize("thresholds", [(1, 1, 0), (2, 1)])
def test_links_by_probing(spark, monkeypatch, thresholds):
    """Large inputs use fewer bit groups and probe for differing bits; force such plans here."""
    from welldeck.llm import hamming
    cuts = np.array_split(np.arange(64), len(thresholds))
    monkeypatch.setattr(hamming, "plan_search", lambda *_: [(c.tolist(), t) for c, t in zip(cuts, thresholds)])
    rng = random.Random(2)
    base = [rng.getrandbits(62) for _ in range(40)]
    near = {b: b ^ sum(1 << k for k in rng.sample(range(62), 4)) for b in base}
    edges = hamming.links_within(spark.createDataFrame([(x,) for p in near.items() for x in p], "fp long"), 4)
    assert {(r["a"], r["b"]) for r in edges.collect()} == {(max(p), min(p)) for p in near.items()}


def test_mix_reaches_targets(docs):
    sizes = {}
    for _, text, _, source, *_ in ROWS:
        sizes[source] = sizes.get(source, 0) + len(words_of(text))
    order = sorted(s for s in sizes if s) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    total, target, left = sum(sizes.values()), {}, set(order)
    while left:
        rest = total - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        full = {s for s in left if share[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in full} if full else share
        left = left - full if full else set()
    got = mixing.source_targets(docs.groupBy("source").agg(F.sum(mixing.text_size(F.col("text"))).alias("source_size")))
    assert {r["source"]: round(r["target"], 3) for r in got.collect()} == {s: round(t, 3) for s, t in target.items()}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3


def test_quality_measures(docs):
    for r in quality.apply_rules(docs).collect():
        text = next(t for i, t, *_ in ROWS if i == r["doc_id"]) or ""
        w = words_of(text)
        at = {}
        for k in range(len(w) - 4):
            at.setdefault(tuple(w[k:k + 5]), []).append(k)
        covered = {j for ks in at.values() if len(ks) > 1 for k in ks for j in range(k, k + 5)}
        full = [x for x in text.split("\n") if words_of(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered))
        assert r["base_failed"] == (len(w) < 10 or 100 * len(covered) > 20 * len(w)) and not (r["base_failed"] and r["kept"])


def test_quality_verdict(spark):
    draw = random.Random(3)
    plain = [" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(12)) for _ in range(6)]
    texts = ["\n".join(plain), "\n".join(plain).upper(), " # ".join(" ".join(plain).split()), "\n".join([*plain] + ["two words"] * 5),
             " ".join(f"a{i % 10}" if i % 3 else "b" for i in range(12)), " ".join("x" * (30 + i) for i in range(12)),
             " ".join(f"{i}{i * 7}" for i in range(100, 130)), "", None]

    def kept(text):
        w, chars = words_of(text), sum(map(len, words_of(text)))
        kinds = [unicodedata.category(c) for c in text]
        full = [x for x in text.split("\n") if words_of(x)]
        return not (len(re.findall(r"[#*$%&|<>]", text)) > 0.1 * chars or kinds.count("Lu") > 0.4 * chars
                    or not 2 * len(w) <= chars <= 20 * len(w) or len(full) - len(set(full)) > 0.3 * len(text.split("\n"))
                    or sum(k[0] == "L" for k in kinds) < 0.6 * chars)

    got = quality.apply_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {
        r["doc_id"]: not r["base_failed"] and kept(texts[r["doc_id"]] or "") for r in got}
    assert [r["doc_id"] for r in got if r["kept"]] == [0]
    assert sum(not r["base_failed"] for r in got) >= 5


def test_rules_that_reject_much_for_little_work_come_first(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i} " * 40) for i in range(300)], "doc_id long, text string")
    slow = " OR ".join(f"char_length(regexp_replace(text, '[^{c}]+', '')) > 100000" for c in "abcdefgh")
    rules = {"slow and idle": slow, "quick and strict": "n_words > 1"}
    sample = quality.sample_texts(docs).checkpoint()
    assert sample.count() == 300
    assert [quality.order_rules(sample, rules) for _ in range(3)] == [["quick and strict", "slow and idle"]] * 3


def test_fingerprints_of_edits(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    ordered = sorted((i, t or "") for i, t, *_ in ROWS)
    for k, (i, text) in enumerate(ordered):
        half, following = len(text) // 2, ordered[(k + 1) % len(ordered)][1]
        assert rows[i]["n_chars"] == len(text) and rows[i]["edited"] == text[:len(text) - half] + following[:half]
    assert len({rows[i]["fingerprint"] for i, t in ordered if t == ordered[0][1]}) == 1


@pytest.mark.parametrize("radius", [3, 40])
def test_fingerprint_search(docs, radius):
    prints = fingerprints.fingerprint_documents(docs)
    flat = {tuple(r["fp"]) for r in prints.collect()}
    far = lambda a, b: int(np.bitwise_count(np.array(a).view(np.uint64) ^ np.array(b).view(np.uint64)).sum())
    got = {(tuple(r["query"]), tuple(r["fp"]), r["distance"]) for r in fingerprints.similar_fingerprints(prints, prints, radius).collect()}
    assert got == {(a, b, far(a, b)) for a in flat for b in flat if far(a, b) <= radius}


@pytest.mark.parametrize("radius", range(6))
def test_fingerprint_search_finds_any_differing_bits(spark, radius):
    rng = random.Random(radius)
    lanes = lambda x: np.array([x >> 64 * k & 2**64 - 1 for k in range(4)], dtype=np.uint64).view(np.int64).tolist()
    base = rng.getrandbits(256)
    flips = [rng.sample(range(256), radius) for _ in range(60)] + [[100, 180, 20, 240, 130][:radius]]
    near = {tuple(lanes(base ^ sum(1 << b for b in f))) for f in flips}
    table = lambda rows: spark.createDataFrame([(list(r),) for r in rows], "fp array<long>")
    got = fingerprints.similar_fingerprints(table([lanes(base)]), table(near), radius).collect()
    assert {tuple(r["fp"]) for r in got} == near and {r["distance"] for r in got} == {radius}


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://www.example.net/en/1?q", "http://example.com/de/", "http://example.com/fr/", "http://b.org/fr/#x",
            "http://anet/", "http://cheap-pills.example.com/a", "ftp://net", "no scheme", "", None, "http://x.net/a", "://É.org/fr/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, key string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"], r["key"]) for r in
           url_filter.judge_urls(pages, url_filter.default_entries(spark)).collect()}
    assert [got[i][:3] for i in range(len(urls))] == [
        ("a.net", "net/", "block"), ("www.example.net", "example.net/en/", "allow"), ("example.com", "example.com/de/", "block"),
        ("example.com", None, "allow"), ("b.org", "org/fr/", "allow"), ("anet", None, "allow"),
        ("cheap-pills.example.com", None, "block"), ("net", None, "allow"), ("", None, "allow"), ("", None, "allow"),
        ("", None, "allow"), ("x.net", "net/", "block"), ("É.org", "org/fr/", "allow")]


def test_listed_sites_in_any_spelling(spark):
    site = "casino-win.example.com"
    blocked = [f"http://{site}{x}" for x in ("", "/", "?x=1", "#a", ":8080", ":8080/a", "./a")] + [f"http://me:pw@www.{site}", "http://b.org/bad//x"]
    # Rules stay literal: neither a port nor an empty path fits them.
    allowed = ["http://a.net", "http://a.net:80/", "http://b.org/", f"http://x{site}/"]
    entries = url_filter.default_entries(spark).union(spark.createDataFrame([("b.org/bad/x", "block", False)]))
    pages = spark.createDataFrame([(u,) for u in blocked + allowed], "url string")
    got = {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, entries).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_html_main_text(spark):
    page = ("<html><head><title>T</title><script>a='</p>'</script></head><body><nav>menu</nav><div class='ad box'>buy</div>"
            "<article><h1>Head &amp; tail</h1><p>One <b>tw</b>o\n three<br>four<p>five<form>mail</form><div class=comments>me</div>"
            "</article><footer>end</footer>")
    # Pages without a marked article: what all pages of the site say is cut, what differs stays.
    plain = [f"<body><div>Always here</div><section><p>Story {i} is new</p></section>" for i in range(6)]
    rows = [(0, "http://a.b/1", page), (1, None, None), (2, "http://a.b/2", "")] + [
        (10 + i, f"http://site.c/{i}", h) for i, h in enumerate(plain)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "Head & tail One two three four five", 1: "", 2: ""} | {10 + i: f"Story {i} is new" for i in range(6)}


def test_html_repeated_label_keeps_what_stands_below(spark):
    pages = [f"<body><a href='#main'>Skip to content</a><div>Latest<section><p>Story {i} is new</p></section></div>" for i in range(6)]
    frame = spark.createDataFrame([(i, f"http://site.c/{i}", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(frame).collect()} == {i: f"Story {i} is new" for i in range(6)}


def test_html_importance_chooses_on_pages_with_an_article(spark):
    """Beside an article only what varies stays; the article stays even if the site repeats it."""
    pages = [f"<div class='lead'>Lead {i}</div><div class='x'>On every page</div><article><h1>Copied</h1><p>Same story</article>"
             for i in range(8)]
    frame = spark.createDataFrame([(i, f"http://site.d/{i}", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(frame).collect()} == {
        i: f"Lead {i} Copied Same story" for i in range(8)}


@pytest.mark.parametrize("html, text", [
    ("<body class='no-sidebar'><article>Text", "Text"),
    ("<div class='content with-sidebar'><article>Text</article></div>", "Text"),
    ("<div class='sidebar'><div id=menu><main class=widget>Text</main>more</div></div>", "Text"),
    ("<article>A<section id='related-work'>B</section><section id='share-price'>C</section></article>", "A B C"),
    ("<article>A<div class='related-posts'>B</div><div class='box cookie_bar'>C</div>D</article>", "A D"),
    ("<article>A<div class=comments><article>B</article></div></article>", "A"),
    ("<article>One <span class='ad'>buy <span>now</span> here</span>two <a class=share>x</a><i>three</i></article>", "One two three"),
    ("<article>A <a class=promo><div>B <b>C</b> D</div>E</a>F<ul><li>G<span class=ad>H<li>I</ul></article>", "A F G I"),
    ("<article><pre>x = 1 <span class='token comment'># one</span></pre></article>", "x = 1 # one"),
    ("<aside><article>A</article></aside><p>B", "B"),
    ("<section>A <span class=ad><div>B <span>C</span> D</div>E</span>F", "A F"),
])
def test_html_names_of_noise(html, text):
    assert " ".join(b[2] for b in html_text.Page(html).blocks) == text


@pytest.mark.parametrize("html, blocks", [
    ("<p>5 km<img src=x>, then</p><p>on", ["5 km, then", "on"]),
    ("<p>a<ruby>b<rt>c</rt></ruby>d<label>e</label></p>", ["abcde"]),
    ("<p>5 km<script>x</script>, then <button><p>buy</p></button>on</p>", ["5 km, then on"]),
    ("a<svg><g><text>x</text></g></svg>b<div>c</div>d", ["ab", "c", "d"]),
    ("<button>never closed<article>x</article><p>y", []),
])
def test_html_elements_within_a_line_do_not_split_it(html, blocks):
    assert [b[2] for b in html_text.Page(html).blocks] == blocks


def test_html_deep_nesting_takes_bounded_memory():
    tracemalloc.start()
    page = html_text.Page("<div>x" * 40_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(page.blocks) == 40_000 and peak < 60 << 20


def test_html_repetition_counts_more_the_more_pages_show_it(spark):
    rows = [(f"h{n}", f"<div>Always here</div><p>Story {i} is new") for n in (1, 2, 4, 8) for i in range(n)]
    nodes = html_text.node_importance(spark.createDataFrame(rows, "host string, html string")).collect()
    label = [min(r["importance"] for r in nodes if r["host"] == f"h{n}") for n in (2, 4, 8)]
    assert label == sorted(label, reverse=True) and label[0] > html_text.MIN_IMPORTANCE > label[1]


def test_toxicity_finds_disguised_words(spark):
    rng = random.Random(3)
    plain = "the house stands near a quiet river and many people walk there every morning with their dogs".split()
    rows = []
    for i in range(400):
        text = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["blockhead", "nitwit"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    tests = [("the river and a n1tw1t there", 1), ("many people b l o c k h e a d walk", 1), ("every nitwiiiit dogs", 1),
             ("a quiet river", 0), ("", 0), (None, 0)]
    score = toxicity.toxicity_score(model)
    frame = spark.createDataFrame(tests, "text string, want int")
    assert all((r["score"] >= 0.5) == bool(r["want"]) for r in frame.withColumn("score", score("text")).collect())


@pytest.mark.parametrize("disguised, plain", [
    ("a quiet nitwi7", "a quiet nitwit"), ("a quiet nitw1+ there", "a quiet nitwit there"), ("a quiet nitwit!!", "a quiet nitwit"),
    ("unquestionablyblockheaded1y", "unquestionablyblockheadedly"), ("n1twit" * 20, "nitwit" * 20)])
def test_disguise_at_the_end_and_in_long_words(spark, disguised, plain):
    """The disguised words are made up; no other word of their text gives them away."""
    known = spark.createDataFrame([("a quiet nitwit there unquestionablyblockheadedly nitwitnitwit " * 50,)], "text string")
    restorer = toxicity.Restorer(toxicity.letter_model(known))
    hashes = lambda text: [h for w in toxicity._restored_words(pa.array([text]), restorer) for h in w.hashes.tolist()]
    assert hashes(disguised) == hashes(plain)


def test_pieces_do_not_depend_on_what_is_remembered(monkeypatch):
    texts = [r[1] or "" for r in ROWS]
    plain = pieces.PieceTransducer(pieces.default_model())
    monkeypatch.setattr(pieces, "CACHED_BYTES", 2_000)
    short = pieces.PieceTransducer(pieces.default_model())
    assert all(plain.encode(t).tolist() == short.encode(t).tolist() for _ in range(3) for t in texts)


def test_pieces_equal_the_library(spark, docs):
    import sentencepiece
    model = pieces.default_model()
    ours, theirs = pieces.PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    parts = ["a", "in", "the", " ", "   ", "\n", "é", "漢", "😀", "0", "er", "ing", "aaaa", "The ", "http://", "▁"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert list(ours.encode(text)) == theirs.encode(text)
    encoded = pieces.encode_documents(docs, model)
    assert encoded.where("NOT restored").count() == 0
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, model).collect()} == {i: t or "" for i, t, *_ in ROWS}


def test_empty_tables_and_null_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    nulls = spark.createDataFrame([(None,) * 8, (None,) * 8, (1, None, None, None, None, None, None, None)], SCHEMA)
    steps = [substrings.remove_repeats, lines.remove_repeated_lines, near_duplicates.near_duplicate_groups,
             near_duplicates.keep_one_per_group, mixing.mix_sources, quality.apply_rules, fingerprints.compare_with_edits,
             lambda d: pieces.encode_documents(d, pieces.default_model())]
    for step in steps:
        assert step(empty).count() == 0
        assert step(nulls).count() == (0 if step is mixing.mix_sources else 3)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    score = toxicity.toxicity_score(toxicity.fit_toxicity(nulls, labels))
    assert nulls.where(score("text") < 0.5).count() == 3
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_text.extract_text(pages).count() == url_filter.judge_urls(pages, url_filter.default_entries(spark)).count() == 0
