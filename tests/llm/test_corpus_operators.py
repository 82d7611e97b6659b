"""The corpus operators on small rows made up for these tests, against brute force where
that is possible, with nulls, empty texts, repeated rows, extra columns and empty tables."""

import glob
import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest

from tessera.llm import (decontamination, embedding_dedup, html_text, licenses, line_dedup, packing, pii, shingle_join,
                         token_shards, tokens, toxicity)
from tessera.session import Stages

SCHEMA = "doc_id long, text string, lang string, line string, lines string, node string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("ban", "dor", "fel", "gis", "nam", "pur")]


def frame(spark, texts):
    """Documents numbered from 1 (or given with their ids), with columns whose names the
    operators use themselves."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def stages(spark):
    made = Stages(spark)
    yield made
    made.cleanup()


def test_benchmark_passages(spark):
    item = prose(1, 14)
    docs = frame(spark, [f"Before. {item.upper()}! After", "clean words only", None, "", "ka, LO?", "x" * 50_000])
    bench = spark.createDataFrame([(7, item), (8, "ka lo"), (9, None), (8, "ka lo"), (10, "!?")], "item_id long, text string")
    found = {r.doc_id: r.contamination for r in decontamination.find_passages(docs, bench).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(1, 7)] == [
        (16, 14, [7]), (3, 0, []), (0, 0, []), (0, 0, []), (2, 2, [8]), (1, 0, [])]
    offsets = decontamination.passage_offsets(decontamination.find_passages(docs, bench)).filter("doc_id = 1").first()
    (span,) = offsets.passages
    assert offsets.text[span.start:span.end] == item.upper()
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 6]
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 6


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("plain &lt;b&gt; text", "plain <b> text"),
    ("<nav><a>Home</a></nav><article><h1>Title</h1><p>One&nbsp;<b>bold</b>\n word<p>Two<br>lines<div class='ad'>Buy</div><p>Three</article>"
     "<section id=comments><p>A long comment by some reader of the page</section><footer>&copy; Us</footer>",
     "Title\nOne bold word\nTwo lines\nThree"),
    ("<script>var a='</p>';</script><div class=content><p>First part of it</p><form><p>Sign up</p></form><p>Last</p></div>",
     "First part of it\nLast"),
    ("<p>unclosed <b>text <p>next <!-- gone", "unclosed text\nnext"),
    ("<html><head><meta charset=utf-8><title>T</title><body><p>The text of the page</p></body></html>", "The text of the page"),
    ("<head><link rel=icon><p>No body tag either", "No body tag either"),
    ("<div class='content has-sidebar'><p>Text beside a bar</p><div class=sidebar>Links</div></div>", "Text beside a bar"),
    ("<p>Logo</p><div class='content sidebar'><article><p>The article inside</p><p class=ad>Buy</p></article></div>", "The article inside"),
    ("<p>The long main text of this page</p><div class=related><article>Teaser</article></div>", "The long main text of this page"),
    ("<div class='widget'><p>All text of the page</p></div>", "All text of the page"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_licenses(spark):
    known = dict(licenses.TEXTS)
    docs = frame(spark, ["Copyright (c) 2020 Someone\n\n" + known["MIT"].upper(), "Some text\nReleased under the MIT Licence!\nmore",
                         None, "", "the license of this work", known["ISC"].replace("\n", " ")])
    found = {r.doc_id: (r.text_license, r.notices) for r in licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()}
    assert found == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, []), 6: ("ISC", ["ISC"])}


def rewrapped(text, width):
    """The text with each paragraph filled to lines of this width."""
    return "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in text.split("\n\n"))


def test_licenses_in_any_wrapping(spark):
    titles = {name: title for name, title in licenses.TITLES}
    texts = {(name, width, title): f"{title}\n\nCopyright (c) 2020 Someone\nCopyright The Other Authors\n\n{rewrapped(text, width)}"
             for name, text in licenses.TEXTS for width in (*range(30, 90, 3), 10_000) for title in ("", titles[name])}
    found = licenses.find_licenses(frame(spark, texts.values()), licenses.known_licenses(spark)).collect()
    assert {r.doc_id: r.text_license for r in found} == {i: name for i, (name, _, _) in enumerate(texts, 1)}


def test_long_licenses(spark):
    """Paragraphs that hold a copyright line keep their lines, unless all are joined."""
    fill = lambda text, width: "\n\n".join(p if "Copyright (C)" in p else rewrapped(p, width) for p in text.split("\n\n"))
    texts = {}
    for name in licenses.LONG_TEXTS:
        whole = licenses.long_text(name)
        terms = whole.split("END OF TERMS AND CONDITIONS")[0] + ("END OF TERMS AND CONDITIONS" if "END OF TERMS" in whole else "")
        for form, text in {"whole": whole, "joined": rewrapped(whole, 100_000), "terms": terms, "narrow": fill(terms, 50),
                           "wide": fill(terms, 100)}.items():
            texts[name, form] = text
    found = licenses.find_licenses(frame(spark, texts.values()), licenses.known_licenses(spark)).collect()
    licence = {r.doc_id: r.text_license for r in found}
    assert {key: licence[i] for i, key in enumerate(texts, 1)} == {key: key[0] for key in texts}


def test_similar_documents_equal_brute_force(spark, stages):
    texts = []
    for group in range(12):
        words = prose(group, 8 + 9 * group).split()
        for copy in range(5):
            changed = list(words)
            for _ in range(copy * len(words) // 60):
                changed[random.Random(copy).randrange(len(words))] = f"new{copy}"
            texts.append(" ".join(changed))
    texts += [texts[-1].upper(), None, "", "three short words", "Three  short\nwords", "ka " * 3000]
    sets = {}
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in sets}
    for _ in range(8):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    docs = frame(spark, [*texts, (None, texts[0])])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs, stages).collect()}
    assert found.pop(None)[1] is None
    assert found == {i: (len(sets[i]), smallest[i]) for i in sets}


def test_signatures_never_miss_a_similar_set():
    rng = np.random.default_rng(3)
    for n in [*range(1, 40), 63, 64, 65, 120, 128, 250, 500, 1030]:
        for _ in range(6):
            base = rng.integers(0, 2 ** 63, n).astype(np.uint64)
            other = base[: rng.integers(-(-n * 8 // 10), n + 1)]
            extra = int(len(other) / 0.8 - n) if len(other) == n else 0
            other = np.concatenate([other, rng.integers(0, 2 ** 63, extra).astype(np.uint64)])
            assert set(shingle_join.signatures(np.sort(base))) & set(shingle_join.signatures(np.sort(other)))
            assert shingle_join.may_link([shingle_join.sketch(base), shingle_join.sketch(other)], np.array([n, len(other)]))[0, 1]


def test_large_groups_are_cut_into_blocks(spark, stages, monkeypatch):
    words = prose(5, 60).split()
    texts = [" ".join([*words, f"end{i}"]) for i in range(40)]
    monkeypatch.setattr(shingle_join, "BLOCK", 7)
    assert {r.component_id for r in shingle_join.similar_documents(frame(spark, texts), stages).collect()} == {1}


def test_page_text_keeps_the_whole_article():
    long = "A paragraph that goes on for a good while, so that nobody could take it for a label or a link of some page."
    article = (f"<article><h2 id='search-algorithms'>Search</h2><section id='related-work'><p>{long} 1</section>"
               f"<p class='notice-period'>{long} 2</p><div class='ad-slot'>{long} 3</div></article>")
    assert html_text.main_text(article) == f"Search\n{long} 1\n{long} 2"
    assert html_text.main_text(f"<body><h1>Title</h1><p>{long} 1<nav><a>Part one</a></nav><p>{long} 2</body>") == f"Title\n{long} 1\n{long} 2"
    assert html_text.main_text(f"<article><p>{long}</article><article><p>{long} {long}</article>") == f"{long}\n{long} {long}"


def test_benchmark_items_without_an_id_count_as_hits(spark):
    bench = spark.createDataFrame([(None, "ka lo mi"), (4, "mi ru")], "item_id long, text string")
    found = decontamination.find_passages(frame(spark, ["say ka lo mi ru now"]), bench).first().contamination
    assert (found.n_words, found.n_hit, found.items) == (6, 4, [4])


def test_repeated_lines(spark, stages):
    line = "one two three four five six seven eight nine ten"
    texts = [f"{line}\nshort line\nother words stand in this line", f"short line\n{line.upper()}\nkept words of the second text",
             None, "", f"{line} eleven\n\n{line[4:]} zero", line]
    rows = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(frame(spark, texts), stages).collect()}
    assert rows == {1: (texts[0], 0), 2: ("kept words of the second text", 2), 3: (None, 0), 4: ("", 0), 5: ("", 2), 6: ("", 1)}
    assert line_dedup.drop_repeated_lines(frame(spark, texts).limit(0), stages).count() == 0


def test_repeated_lines_agree_with_brute_force(spark, stages):
    """Families of near copies, in which most lines are similar to each other, short lines, and
    rare words that hide a copy from its family."""
    rng = random.Random(11)
    families = [[rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n)] for n in (5, 6, 9, 12, 25, 40) for _ in range(3)]
    def copy(words):
        words = list(words)
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = rng.choice(["rare" + str(rng.randrange(10 ** 6)), rng.choice(WORDS)])
        return " ".join(words)
    short = ["Subscribe now!", "subscribe now!", "文字" * 40, "", "  ", "a b a b"]
    texts = ["\n".join(rng.choice([copy(rng.choice(families)), rng.choice(short)]) for _ in range(8)) for _ in range(250)]
    seen, kept = [], {}
    for i, text in enumerate(texts, 1):
        rest = []
        for line in text.split("\n"):
            words = set(line.lower().split())
            key = words if len(words) >= 5 else line
            alike = lambda o: o == key if isinstance(key, str) or isinstance(o, str) else 10 * len(o & key) >= 8 * len(o | key)
            if not line.strip() or not any(alike(o) for o in seen):
                rest.append(line)
            if line.strip():
                seen.append(key)
        kept[i] = "\n".join(rest)
    found = line_dedup.drop_repeated_lines(frame(spark, texts), stages)
    assert {r.doc_id: r.text for r in found.collect()} == kept


def test_personal_data(spark, stages):
    texts = ["Mail é a.b@c.example.org, from 10.0.0.1 or 999.1.1.1", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
             "call +44 (20) 7946-0958 now", None, "", "a@b " * 2000]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(frame(spark, texts), stages).collect()}
    assert found == {1: [("email", 7, 24), ("ip", 31, 39)], 2: [("card", 5, 24)], 3: [("phone", 5, 23)], 4: [], 5: [], 6: []}


def test_words_that_disclose_a_number(spark, stages):
    """The name stands only beside one number, the verb everywhere."""
    texts = [f"{prose(i, 9)} please call Quentin +1 555 010 9999 {prose(i + 50, 9)}" for i in range(5)]
    texts += [f"please call {prose(i, 12)}" for i in range(100, 160)]
    clean = {r.doc_id: r.text for r in pii.sanitise(frame(spark, texts), stages).collect()}
    assert " please call  [phone] " in clean[1] and clean[30] == texts[29]


def test_buckets_need_the_least_padding():
    rng = random.Random(2)
    for _ in range(20):
        lengths = np.array(sorted(rng.sample(range(1, 40), 7)))
        counts = np.array([rng.randrange(1, 9) for _ in lengths])
        padded = lambda bounds: sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths.tolist(), counts.tolist()))
        best = min(padded([*some, int(lengths[-1])]) for some in itertools.combinations(lengths[:-1].tolist(), 2))
        assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_packing_covers_every_token(spark, stages):
    texts = [prose(i, 5 + 40 * (i % 7)) for i in range(60)] + [None, ""]
    encoder = tokens.load_encoder(open(tokens.vocabulary_path(), "rb").read())
    rows = packing.pack(frame(spark, texts), tokens.vocabulary_path(), stages, max_length=100, batch_tokens=400, buckets=3).collect()
    total, batches = {}, {}
    for r in rows:
        assert r.start == 100 * r.segment and r.n_tokens <= r.bucket_length
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        batches[r.batch_id] = batches.get(r.batch_id, 0) + r.bucket_length
    assert total == {i: len(tokens.encode(encoder, t)) for i, t in enumerate(texts, 1) if t}
    assert max(batches.values()) <= 400 and len({r.bucket_length for r in rows}) == 3
    assert packing.pack(frame(spark, texts).limit(0), tokens.vocabulary_path(), stages).count() == 0


def test_shards_hold_every_text_once(spark, stages, tmp_path):
    texts = [prose(i, 30 + i) for i in range(40)] + [None, ""]
    path = str(tmp_path / "shards")
    index = token_shards.write_shards(frame(spark, texts), tokens.vocabulary_path(), path, stages, length=16, shard_sequences=50).collect()
    files = sorted(glob.glob(os.path.join(path, "part-*")))
    shards = [open(f, "rb").read() for f in files]
    assert sorted(r.slot for r in index) == list(range(len(index)))
    encoder = tokens.load_encoder(open(tokens.vocabulary_path(), "rb").read())
    held = {}
    for r in index:
        (record,) = token_shards.read_records(shards[r.shard][r.offset:r.offset + token_shards.record_bytes(16)], 16)
        for doc in r.doc_ids:
            held.setdefault(doc, 0)
        held[r.slot, "tokens"] = record[record != tokens.END_OF_TEXT].size
    assert sum(v for k, v in held.items() if isinstance(k, tuple)) == sum(len(tokens.encode(encoder, t)) for t in texts)
    assert {k for k in held if not isinstance(k, tuple)} == set(range(1, 41))


def test_stored_sequences_share_their_passages(spark, stages, tmp_path):
    """Random letters hardly compress, so only what texts have in common can save room."""
    rng = random.Random(8)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(9000))  # made up
    index = token_shards.write_shards(frame(spark, [text] * 60), tokens.vocabulary_path(), str(tmp_path / "shards"), stages)
    raw = index.count() * token_shards.record_bytes()
    stored = sum(os.path.getsize(f) for f in glob.glob(os.path.join(stages.paths[0].removeprefix("file:"), "part-*")))
    assert stored < raw / 3


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutation_is_a_permutation(size):
    assert sorted(token_shards.permute(np.arange(size), size, 42)) == list(range(size))


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(4)
    texts = [prose(i, 40) + (f" you {rng.choice(['zorgling', 'blatfink'])} {rng.choice(['gnarfer', 'zorgling'])}" if i % 4 == 0 else "")
             for i in range(400)]  # made-up insults
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i + 1, 1, int(i % 4 == 0)) for i in range(400)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {i + 1 for i in range(400) if i % 4} | {401, 402}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == 402


def test_toxicity_learns_words_of_a_small_language(spark):
    """Six of 300 toxic training texts are in the small language."""
    rng = random.Random(6)
    insults = {"large": ["zorgling", "blatfink", "gnarfer"], "small": ["ploskau", "wimdrek", "quastol"]}  # made up
    training = [i for i in range(1, 4000) if zlib.crc32(str(i).encode()) % 3 != 1][:2000]
    kinds = {i: "large" if k < 294 else "small" if k < 300 else None for k, i in enumerate(training)}
    texts = [(i, " ".join([prose(i, 12), *rng.sample(insults[kind], 3)]) if kind else prose(i, 12)) for i, kind in kinds.items()]
    labels = spark.createDataFrame([(i, 1, int(kind is not None)) for i, kind in kinds.items()], "doc_id long, quality int, toxic int")
    classifier = toxicity.train(frame(spark, texts), labels)
    assert classifier.score(f"{prose(1, 12)} ploskau wimdrek quastol") >= toxicity.REJECT > classifier.score(prose(1, 12))


def test_near_vectors(spark, stages):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 32))
    close = base[:40] + 0.02 * rng.normal(size=(40, 32))
    vectors = np.concatenate([base, close, base[:3]]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [None] * 32)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = {r.vec_id: (r.n_links, r.component_id) for r in
             embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), stages).collect()}
    assert all(found[i] == (0, i) for i, _ in odd)
    assert sum(found[i][0] for i in range(len(vectors))) >= 0.9 * links.sum() and found[340] == (2, 0)
