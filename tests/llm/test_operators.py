"""Every text operator against a plain version, on small rows with odd ones among them."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickbeam.llm.components import connected_components
from clickbeam.llm.debruijn import remove_repeated_spans
from clickbeam.llm.decontaminate import find_benchmark_matches
from clickbeam.llm.jaccard import join_similar
from clickbeam.llm.mixing import mix_sources
from clickbeam.llm.quality import filter_quality
from clickbeam.llm.radix import remove_repeated_bytes
from clickbeam.llm.secrets import fit_secret_model, scan_secrets
from clickbeam.llm.tokens import read_token_files, write_token_files
from clickbeam.llm.toxicity import fit_toxicity, score_toxicity
from clickbeam.llm.wrapper import extract_articles

SCHEMA = "doc_id long, text string, source string, key string, document string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, size):
    return [tuple(items[i:i + size]) for i in range(len(items) - size + 1)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, repeated words, odd ids and nulls."""
    rng = random.Random(1)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mé", "ti", "zu") for b in ("ra", "ne", "si", "ö", "b,")]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = prose(60), prose(150).split()
    out = [prose(80) for _ in range(10)] + [f"{prose(20)}\n{passage} {prose(9)}" for _ in range(6)]
    out += [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 150, 15)] + [" ".join(base)] * 3
    out += ["", None, " \t\n", "one", "one two three", "same " * 400, "ab " * 3000, "é" * 500, prose(4000)]
    return [*enumerate(out), (3, out[3]), (None, out[12]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if n % 7 == 0 else f"s{n % 3}", "x", "y") for n, (i, t) in enumerate(texts)], SCHEMA).repartition(3)


def last(i):
    return (i is None, i or 0)


def test_repeated_spans(docs, texts):
    first = {}
    for i, text in texts:
        for window in windows(words(text), 13):
            first[window] = min(first.get(window, last(i)), last(i))
    want = Counter()
    for i, text in texts:
        gone = {j + k for j, window in enumerate(windows(words(text), 13)) if first[window] < last(i) for k in range(13)}
        want[i, " ".join(w for j, w in enumerate(words(text)) if j not in gone), len(words(text)), len(gone)] += 1
    assert Counter(map(tuple, remove_repeated_spans(docs).collect())) == want


def test_repeated_bytes(docs, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(d[j:j + 200] for _, d in data for j in range(len(d) - 199))
    want = Counter()
    for i, d in data:
        mask = np.zeros(len(d), bool)
        for j in range(len(d) - 199):
            if seen[d[j:j + 200]] > 1:
                mask[j:j + 200] = True
        spans = int((np.diff(mask.astype(int), prepend=0) == 1).sum())
        want[i, bytes(np.frombuffer(d, np.uint8)[~mask]), len(d), int(mask.sum()), spans] += 1
    assert Counter((r[0], bytes(r[1]), *r[2:]) for r in remove_repeated_bytes(docs).collect()) == want


@pytest.mark.parametrize("block_words", [20, 1_000_000])
def test_benchmark_matches(spark, docs, texts, block_words):
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), t or ""))
    items = [(1, " ".join(texts[2][1].split()[5:30])), (2, texts[11][1].upper()[:200]), (2, "ONE two three"), (3, None), (4, "..."), (5, "same " * 12), (None, " ".join(texts[4][1].split()[:12]))]
    tests = [(i, w) for i, t in items if (w := lower(t))]
    want = Counter()
    for i, text in texts:
        own, hit, found = lower(text), set(), set()
        for item, w in tests:
            size = min(10, len(w))
            for j, window in enumerate(windows(own, size)):
                if window in windows(w, size):
                    hit |= {*range(j, j + size)}
                    found |= {str(item)} if item is not None else set()
        want[i, len(own), len(hit), tuple(sorted(found))] += 1
    got = find_benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words).collect()
    assert Counter((r.document.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert all(r.n_hit == sum(x["words"] for x in r.spans) and r.document.key == "x" for r in got)


def test_similarity_join(docs, texts):
    sets = [{*(windows(w, 5) or [tuple(w)])} if (w := words(t)) else set() for _, t in texts]
    links = {a: {b for b in range(len(sets)) if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in range(len(sets))}
    want = Counter()
    for a, (i, _) in enumerate(texts):
        group, new = {a}, {a}
        while new:
            new = {y for x in new for y in links[x]} - group
            group |= new
        want[i, min((texts[x][0] for x in group if texts[x][0] is not None), default=None), len(links[a])] += 1
    assert Counter(map(tuple, join_similar(docs).collect())) == want


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 200)] + [(300, 300), (7, 6)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 200)}


def test_mix_meets_its_targets(docs, texts):
    for block in (12, 1000):
        rows = mix_sources(docs, block_docs=block).collect()
        assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((i, len(words(t))) for i, t in texts)
        total = sum(r["size"] for r in rows)
        for source in {r.source for r in rows}:
            own = [r for r in rows if r.source == source]
            largest = max(r["size"] for r in own)
            assert all(0 <= r.copies <= 2 for r in own)
            assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 2 * largest
        assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
        assert Counter(rows) == Counter(mix_sources(docs, block_docs=block).collect())


def test_token_files_round_trip(docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, want, start = Tokenizer.from_file(path), [], 0
    for i, text in sorted(texts, key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    folder = str(tmp_path / "tokens")
    got = read_token_files(write_token_files(docs, folder, path, 2, length=64), folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_learned_filters_on_held_out_rows(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghi") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(900):  # made-up prose; insults and symbols mark the labelled faults
        text, toxic, bad = [word() for _ in range(80)], i % 5 == 0, i % 4 == 1
        for _ in range(4 * toxic):
            text[rng.randrange(80)] = rng.choice(["scoundrel", "nitwit", "blockhead"])
        rows.append((i, " ".join(f"{x}&&" if bad else x for x in text), int(toxic), int(not bad)))
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows] + [(None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x, q) for i, _, x, q in rows[:500]] + [(None, 1, 1), (3, None, None)], "doc_id long, toxic int, quality int")
    toxic = {r.document.doc_id: r.toxic for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    kept = {r.doc_id: r.kept for r in filter_quality(docs, labels).collect()}
    assert np.mean([toxic[i] == bool(x) for i, _, x, _ in rows[500:]]) > 0.98
    assert np.mean([kept[i] == bool(q) for i, _, _, q in rows[500:]]) > 0.98
    assert not toxic[None] and not kept[900]
    none = score_toxicity(docs, fit_toxicity(docs, labels.where("false")))
    assert none.where("toxic").count() == 0


def test_articles(spark):
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a>Menu {0}</a></nav><div class="cookie-notice">Cookies {0}</div>'
            '<div class="content"><h1>Title {0}</h1><p>First&nbsp;&amp;\n <b>bold</b> {0}<p>Second<br>line {0}<ul><li>item {0}</ul><div>Read more on our site</div></div>'
            '<div id="comments"><p>Reader {0}</p></div><form>Mail {0}</form><script>var a="</p>";</script><footer>End {0}</footer></body></html>')
    rows = [(i, f"https://a.example/{i}", page.format(f"x{i}" * 5)) for i in range(20)] + [(50, None, None), (51, "https://b.example/", ""), (52, "x", "plain <b>text"), (1, "https://a.example/1", page.format("x1" * 5))]
    got = Counter((r.page_id, r.text) for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    want = Counter({(i, "Title {0}\nFirst & bold {0}\nSecond line {0}\nitem {0}".format(f"x{i}" * 5)): 1 + (i == 1) for i in range(20)})
    assert got == want + Counter([(50, ""), (51, ""), (52, "plain text")])


def test_articles_keep_every_varying_part(spark):
    parts = ('<div class="entry-header"><h1>Title {0}</h1></div><div class="entry-content"><p>Text {0}</p><ul>{1}</ul></div>', '<h1>Title {0}</h1><article><p>Text {0}</p><ul>{1}</ul></article>')
    rows, want = [], {}
    for n, part in enumerate(parts):
        for i in range(20 * n, 20 * n + 20):
            items = [f"item {i} {j} " + "long " * 9 + "list" for j in range(12)]
            text = part.format(i, "".join(f"<li>{x}</li>" for x in items))
            rows.append((i, f"https://{n}.example/{i}", f'<body><div class="slogan">Same on all pages</div>{text}<div class="menu">Menu {i}</div></body>'))
            want[i] = "\n".join([f"Title {i}", f"Text {i}", *items])
    got = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want


def test_short_and_odd_secrets(spark):
    # All credentials here are made up for the test.
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abcdefghi") for _ in range(n))
    key = lambda: f"{word(4).title()}{rng.choice('!#$x')}{rng.randint(10, 999)}{word(2)}"
    rows = []
    for _ in range(150):
        for before, value, after, secret in (('password="', key(), '"', True), ("db://user:", key(), "@host", True), ("token: ", key(), " ", True), ("note: ", word(6), " ", False), ("password: ", word(6), " ", False)):
            start = len(f"{word(5)} {before}")
            rows.append((f"{word(5)} {before}{value}{after} {word(5)}", start, start + len(value), secret))
    model = fit_secret_model(spark.createDataFrame(rows, "text string, start long, stop long, is_secret boolean"))
    texts = {1: ('a password="Tr0ub4dor3" b', "Tr0ub4dor3"), 2: ("a db://me:p4!s#W@host b", "p4!s#W"), 3: ("a token: aB3$x9 b", "aB3$x9"), 4: ("a note: abcdef b", None), 5: (None, None), 6: ("password:" + " " * 40 + "p4!s#W\nuser: me", "p4!s#W")}
    found = scan_secrets(spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string"), model).collect()
    got = {(r.doc_id, texts[r.doc_id][0][r.start:r.stop]) for r in found}
    assert {(i, x) for i, (_, x) in texts.items() if x} <= got
    assert {i for i, _ in got} == {1, 2, 3, 6}


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items, pages = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "page_id long, url string, html string")
    results = [remove_repeated_spans(docs), remove_repeated_bytes(docs), find_benchmark_matches(docs, items), join_similar(docs), mix_sources(docs), score_toxicity(docs, fit_toxicity(docs, labels)), filter_quality(docs, labels), extract_articles(pages)]
    assert [r.count() for r in results] == [0] * len(results)
