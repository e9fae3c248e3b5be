"""Operators against brute force, round trips and held-out accuracy.

All texts, pages and secrets are made up for these tests.
"""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from snapsift.llm import digest_report, digests, html_text, jobs, language, mixing, packing, quality, secret_scan, simhash, toxicity, warc
from snapsift.operators import graph

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_templates_of_a_site_are_removed(spark):
    page = "<html><head><title>t</title></head><body><div><p>Our site &amp; you</p></div>{}<footer>f</footer></body></html>"
    bodies = [f"<div><p>Story {i} <b>of</b>\n the day</p><p>More</p></div><div class='comments'>Nice!</div>" for i in range(5)]
    rows = [(i, f"http://a.example/{i}", page.format(b)) for i, b in enumerate(bodies)] + [(9, "http://b.example/", page.format(bodies[0]))]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    for broadcast in (1000, 0):
        got = {r.page_id: r.text for r in html_text.extract_text(pages, broadcast=broadcast).collect()}
        assert got[3] == "Story 3 of the day\n\nMore"
        assert got[9] == "Our site & you\n\nStory 0 of the day\n\nMore"


def test_templates_inside_and_outside_articles(spark):
    box = "<div><h3>Our picks</h3><p>Ten hats</p></div>"
    html = [f"<body><article><p>Story {i}</p>{box}<p>The end</p></article></body>" for i in range(40)]
    html[0] = f"<body><div><p>A long story</p></div><article><p>Teaser</p></article>{box}</body>"
    for i in (1, 2, 3):  # three of forty pages are too few for a template
        html[i] = f"<body><div><p>Story {i}</p><div><p>Same words</p></div></div></body>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages).collect()}
    assert got[0] == "A long story\n\nTeaser"
    assert got[2] == "Story 2\n\nSame words"
    assert got[9] == "Story 9\n\nThe end"


@pytest.mark.parametrize(("html", "text"), [
    ('<div class="no-sidebar"><div class="has-footer wide"><p>Story</p></div></div>', "Story"),
    ('<div class="sidebar"><article><p>Story</p></article></div>', "Story"),
    ('<article><section class="search-results-study"><p>We searched</p></section><div class="related-work"><p>Others did</p></div></article>', "We searched\n\nOthers did"),
    ('<p>One <script>x = "</p>"</script>line <a class="share-button" href="#">Share</a> of\n <svg><title>icon</title></svg>text</p>', "One line of text"),
    ('<p>Story</p><span class="comment-count"><span>3</span> comments</span><div id="site-footer">Us</div>', "Story"),
    ('<p>Story <button>never closed</p><p>More</p>', "Story\n\nMore"),
    ("<head><title>t</title><body><p>No end of head", "No end of head"),
    ('<p>a &lt;b&gt; &amp;amp; c&nbsp;d</p><!-- note --><ul><li>x<li>y</ul>', "a <b> &amp; c d\n\nx\n\ny"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ("<p>" + "long " * 200_000, ("long " * 200_000).strip()),
])
def test_text_of_single_pages(html, text):
    assert html_text.Page(html).main_text(set()) == text


def test_packing_is_gapless_and_whole(spark, docs, texts):
    from os import environ
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(f"{environ['TOKENIZER_DIR']}/{packing.VOCABULARY}").encode
    rows = packing.pack(docs, with_ids=True).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) and r.start == len(found.setdefault(r.doc_id, []))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
    assert found == {i: encode(t, add_special_tokens=False).ids + [1] for i, t in texts.items()}
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 4096 and len(used) <= 1.01 * sum(used.values()) / 4096 + 1


def test_tokens_of_words_are_those_of_whole_texts(monkeypatch):
    from os import environ
    from tokenizers import Tokenizer

    path = f"{environ['TOKENIZER_DIR']}/{packing.VOCABULARY}"
    encode = Tokenizer.from_file(path).encode
    monkeypatch.setattr(packing, "WORDS_KEPT", 300)  # forget words on the way
    tokenizer = packing._Tokenizer(path)
    rng = random.Random(2)
    parts = [*"aBßÅéñΣσςİıǰJHT½²٣漢字🙂'\".,;:!?-_$ \n\t\r\x00\x85\xa0\u2028\u200b", "'s", "'LL", "don't", "\u030c", "\u0331", "e\u0301", "\u212b", "ΑΣ", "word", "The", ", ", " "]
    for _ in range(60):
        texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(50)]
        assert [np.frombuffer(ids, "<u4").tolist()[:-1] for ids in tokenizer(texts)] == [encode(t, add_special_tokens=False).ids for t in texts]


def test_plain_words_need_only_the_merge_rules():
    from os import environ

    tokenizer = packing._Tokenizer(f"{environ['TOKENIZER_DIR']}/{packing.VOCABULARY}")
    text = "Plain words été Straße λόγος слово unbelievablenesses"
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.encode = None
    assert np.frombuffer(next(tokenizer([text])), "<u4").tolist()[:-1] == whole


def test_letters_signs_and_special_tokens_have_the_tokens_of_whole_texts():
    from os import environ

    tokenizer = packing._Tokenizer(f"{environ['TOKENIZER_DIR']}/{packing.VOCABULARY}")
    letters = [c for c in map(chr, range(0x500)) if packing.LETTERS.fullmatch(c)]
    signs = ["word" + a + b for a in packing.SIGNS for b in packing.SIGNS + ">"]
    special = ["word<|endoftext|>", "word<|endoftext|>.", "1<|startoftext|>$ word|>"]
    texts = [*(f"{c} a{c}b {c}{c}\u03a3 {c}" for c in letters), *letters, *signs, " ".join(signs), *special]
    found = [np.frombuffer(ids, "<u4").tolist()[:-1] for ids in tokenizer(texts)]
    assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_tokens_do_not_depend_on_how_many_texts_are_split_together(monkeypatch, texts):
    from os import environ

    path = f"{environ['TOKENIZER_DIR']}/{packing.VOCABULARY}"
    some = [None, *list(texts.values())[:50], ""]
    together = list(packing._Tokenizer(path)(some))
    monkeypatch.setattr(packing, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(packing, "CHARS_AT_ONCE", 5_000)
    assert list(packing._Tokenizer(path)(some)) == together


def test_workers_forget_words_after_packing(spark, docs):
    docs.select(packing.pieces(F.col("text"))).write.format("noop").mode("overwrite").save()

    @F.pandas_udf("long")
    def kept(ids: pd.Series) -> pd.Series:
        import gc

        return ids * 0 + sum(type(x).__name__ == "_Tokenizer" for x in gc.get_objects())

    assert spark.range(0, 64, 1, 16).select(F.max(kept("id"))).first()[0] == 0


def test_edges_of_near_duplicates_take_one_python_worker(monkeypatch, docs):
    plans = []

    def joined(nodes, edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return graph.connected_components(nodes, edges)

    monkeypatch.setattr(simhash, "connected_components", joined)
    simhash.near_duplicates(docs)
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_languages_held_out(spark, data_dir, docs):
    found = jobs.document_languages(spark, f"{data_dir}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_code_lengths_do_not_depend_on_neighbours():
    trees = language.fit_trees({"a": ["aba " * 40], "b": ["cdc " * 40]})
    together = trees.code_lengths(["aba aba", "", "cdc", "zz"])
    assert np.allclose(together, np.concatenate([trees.code_lengths([t]) for t in ["aba aba", "", "cdc", "zz"]]), atol=1e-3)
    assert together[0].argmin() == 0 and together[2].argmin() == 1


def test_near_duplicates_against_all_pairs(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    ids = sorted(prints)
    smallest = {i: i for i in ids}

    def top(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((top(a), top(b)))
                smallest[y] = x
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], top(i)) for i in ids}


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 8)
    rng = random.Random(1)
    prints = {rng.getrandbits(12) for _ in range(300)}
    edges = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 1).collect()
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for e in edges:
        assert e.src in prints and e.dst in prints
        root[top(e.src)] = top(e.dst)
    for p in prints:
        for b in range(12):
            assert p ^ 1 << b not in prints or top(p) == top(p ^ 1 << b)


def test_unrelated_texts_with_null_or_repeated_ids_all_stay(spark):
    words = random.Random(4)
    texts = [" ".join(f"w{words.randrange(5000)}" for _ in range(60)) for _ in range(5)]
    rows = list(zip([None, None, 7, 7, 8], texts)) + [(None, texts[0]), (9, texts[4])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert {r.doc_id for r in kept if r.text == texts[4]} == {8}


def test_rare_toxic_texts_are_learned_from(spark):
    # One text in two thousand is toxic; the words are made up.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeilmnorst", k=rng.randrange(2, 9))) for _ in range(400)]
    sentence = lambda more=(): " ".join(rng.sample([*rng.choices(words, k=8), *more], 8 + len(more))).capitalize() + "."
    rows = [(i, " ".join([sentence(), sentence(["vile", rng.choice(["scum", "filth"])] if i % 2000 == 0 else []), sentence()]), int(i % 2000 == 0)) for i in range(100_000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(frame.where("doc_id % 4000 < 2000"))
    found = frame.where("doc_id % 4000 >= 2000").select("toxic", "text", toxicity.toxicity(F.col("text"), model).alias("t")).where("t.score >= 0.7").collect()
    assert len(found) >= 0.9 * 25 and all(r.toxic for r in found)
    assert all("vile" in r.text[s.start : s.end].lower() for r in found for s in r.t.sentences)


def test_many_rows_without_id_do_not_swell_the_language_sample(spark, monkeypatch):
    taken = {}
    monkeypatch.setattr(language, "fit_trees", lambda texts: taken.update(texts))
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), F.col("id")).alias("text"), F.lit("en").alias("lang"))
    language.train_languages(rows.unionByName(rows.where("doc_id is null").limit(1).crossJoin(spark.range(5000)).drop("id")), sample=100)
    assert 50 < len(taken["en"]) < 200


def test_toxic_sentences_are_found():
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(300)]
    sentence = lambda extra=(): " ".join([*rng.choices(plain, k=8), *extra]) + "."
    texts, toxic = [], []
    for i in range(600):
        toxic.append(i % 4 == 0)
        texts.append(" ".join([sentence(), sentence(["vile", "scum"] if toxic[-1] else []), sentence()]))
    model = toxicity.fit_sentences(texts[:400], np.array(toxic[:400], int))
    assert [model.score(t) >= 0.7 for t in texts[400:]] == toxic[400:]
    start, end, _ = max(model.sentences(texts[400]), key=lambda s: s[2])
    assert "vile" in texts[400][start:end] and texts[400][start:end].count(".") == 1
    assert model.score("") == model.score(None) == 0


def test_quality_counts_and_verdicts(docs, texts):
    kept = 0
    for r in quality.judge_quality(docs.select("doc_id", "text")).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r[c] for c in quality.COUNTS) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
        kept += r.kept
    assert 0.75 * len(texts) < kept < 0.95 * len(texts)


def test_archives_give_back_what_was_written(spark, tmp_path):
    html = ["<p>one</p>", "two\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "", None, "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.archive_pages(pages, f"{tmp_path}/archives", least=1)
    rows = {int(re.search(r"\d+", r.record_id)[0]): r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert {i: r.record_type for i, r in rows.items()} == {0: "revisit", 1: "response", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert rows[0].refers_to == rows[2].record_id and rows[0].payload is None
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert i == 0 or bytes(rows[i].payload) == data
        assert rows[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    only = warc.read_archives(spark, f"{tmp_path}/archives", payload=False).where("record_type = 'revisit'").collect()
    assert [r.record_id for r in only] == [rows[0].record_id]


def test_secrets_by_pattern_and_by_network(spark):
    rng = random.Random(3)
    key = lambda: "x7" + "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=22))
    made_up = "a" * 24
    text = f"password = 'hunter2!' token: {made_up} API-KEY=zz secret:short AKIA{'Q7' * 9}"
    assert secret_scan.pattern_spans(text) == sorted(
        [("assign", m.start(), m.end()) for m in re.finditer(r"password = 'hunter2|token: a+", text)]
        + [("access", text.index("AKIA"), len(text)), ("hex", text.index(made_up), text.index(made_up) + 24)], key=lambda s: s[1])
    rows = [f"login with {key()} now" for _ in range(300)] + [f"see report-2024-{rng.randrange(10)}-summary.final of May" for _ in range(300)]
    findings = spark.createDataFrame([(t, int(i < 300)) for i, t in enumerate(rows)], "t string, secret int").toPandas()
    findings["text"] = [secret_scan.in_context(t, *secret_scan.candidates(t)[0]) for t in findings.t]
    findings = findings.sample(frac=1, random_state=0)
    unseen = spark.createDataFrame([(1, f"login with {key()} now"), (2, "see report-2024-3-summary.final of May"), (3, None)], "doc_id int, text string")
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.find_secrets(unseen, findings).collect()}
    assert found == {1: ["model"], 2: [], 3: []}


def _made_up_key(rng):
    return "k7" + "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=22))


@pytest.fixture(scope="module")
def rare_secrets(spark):
    """Many harmless candidates, 40 secrets that the patterns find and 40 that they miss; all are made up."""
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        words = [f"{rng.choice(['report', 'summary', 'minutes', 'invoice'])}-{rng.randrange(10**4)}-final.of.may" for _ in range(5)]
        extra = f"token = {_made_up_key(rng)}" if i % 100 == 0 else f"use {_made_up_key(rng)}" if i % 100 == 1 else ""
        rows.append((i, " and ".join(words) + f" {extra} today"))
    return spark.createDataFrame(rows, "doc_id int, text string").repartition(4)


def test_rare_secrets_are_all_learned_from(rare_secrets):
    findings = secret_scan.labelled_findings(rare_secrets)
    assert (findings.secret == 1).sum() == 40 and (findings.secret != 1).sum() == secret_scan.FINDINGS


def test_too_few_secrets_are_reported(spark, caplog):
    few = spark.createDataFrame([(1, "token = k7abcdEFGH23"), (2, "see report-2024-final.of.may")], "doc_id int, text string")
    findings = secret_scan.labelled_findings(few)
    assert [len(r.secrets) for r in secret_scan.find_secrets(few, findings).orderBy("doc_id").collect()] == [1, 0]
    assert "1 known secrets" in caplog.text


def test_small_tables_have_a_network_too(spark):
    rng = random.Random(12)
    rows = [(i, f"please use {_made_up_key(rng)} from now on" if i % 2 else f"see the {rng.choice(['report', 'summary'])}-{rng.randrange(3000)}.pdf or ask ana.{i}@mail{i}.example.com") for i in range(40)]
    found = {r.doc_id: len(r.secrets) for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert sum(found[i] for i in range(1, 40, 2)) >= 18 and sum(found[i] for i in range(0, 40, 2)) <= 1


def test_network_finds_what_the_patterns_miss(rare_secrets):
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.find_secrets(rare_secrets).collect()}
    assert sum("model" in found[i] for i in range(1, 4000, 100)) >= 36
    assert sum("model" in kinds for i, kinds in found.items() if i % 100 > 1) <= 40


def test_threshold_keeps_the_recall_where_secrets_are_rare():
    rng = random.Random(6)
    texts = [secret_scan.in_context(_made_up_key(rng), 0, 24) for _ in range(1000)]
    secret = np.array([i % 20 == 0 for i in range(1000)], float)
    network = secret_scan.SecretNetwork.fresh()
    network.calibrate(texts, secret)
    reached = network.chances(texts) >= network.threshold
    assert reached[secret == 1].mean() >= 0.95
    assert network.precision == pytest.approx(secret[reached].mean())


def test_short_and_letter_only_runs_are_candidates():
    text = "pwd: hT7kQ2xZ9m, QwLkZmXpRtVbNcHs; Donaudampfschiff 1234567890 UNDERSTOOD a1b2"
    assert [text[a:b] for a, b in secret_scan.candidates(text)] == ["hT7kQ2xZ9m", "QwLkZmXpRtVbNcHs"]


def test_secrets_are_masked(spark):
    rows = spark.createDataFrame([(1, "a token=abcdef1 b", 17)], "doc_id int, text string, n_chars int")
    assert [tuple(r) for r in secret_scan.mask_secrets(rows).collect()] == [(1, "a [secret] b", 12)]


def test_masking_takes_one_python_worker_for_each_task(spark):
    rows = spark.createDataFrame([(1, "a token=abcdef1 b")], "doc_id int, text string")
    plan = secret_scan.mask_secrets(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_targets_by_waterfilling(spark):
    sizes = {"a": 10, "b": 1, "c": 500, "d": 40, None: 7}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    weights, left, target = dict(zip(sizes, (1, 2, 3, 1, 2))), dict(sizes), {}
    total = sum(sizes.values())
    while left:
        share = (total - sum(target.values())) / sum(weights[s] for s in left)
        full = [s for s in left if share * weights[s] > 3 * sizes[s]]
        for s in full or list(left):
            target[s] = 3 * sizes[s] if full else share * weights[s]
            del left[s]
    assert {r.source: r.target for r in mixing.source_targets(rows).collect()} == pytest.approx(target)


def test_mix_meets_its_targets_and_repeats_itself(docs):
    mixed = mixing.mix_sources(docs)
    rows = sorted((r.doc_id, r.copies) for r in mixed.collect())
    assert rows == sorted((r.doc_id, r.copies) for r in mixing.mix_sources(docs.repartition(3)).collect())
    assert {c for _, c in rows} <= {0, 1, 2, 3}
    taken = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in taken.collect())
    assert mixing.mixed_documents(docs).count() == sum(c for _, c in rows)


def test_many_repeated_rows_mix_quickly(spark):
    rows = spark.range(60_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("six words that are always here").alias("text"), F.lit("a").alias("source"))
    rows = rows.unionByName(spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.lit("b").alias("source")))
    taken = {r.source: (r.taken, r.target) for r in mixing.mix_sources(rows).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()}
    assert all(abs(got - want) <= 6 for got, want in taken.values()) and len(taken) == 2


def test_digests_follow_shared_passages(docs, texts):
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in digest_report.digest_report(docs).collect()}
    for i, after in zip(order, [*order[1:], order[0]]):
        own, half = texts[i], len(texts[i]) // 2
        copy = own[: len(own) - half] + texts[after][:half]
        assert (rows[i].n_chars, bytes(rows[i].edited_sha256)) == (len(own), hashlib.sha256(copy.encode()).digest())
        assert bytes(rows[i].fingerprint) == digests.digests([own])[0]
        assert rows[i].near_next == digests.likeness(bytes(rows[i].fingerprint), bytes(rows[after].fingerprint))
    long = [r for r in rows.values() if r.n_chars > 500]
    assert np.mean([r.near_edited > 0.3 for r in long]) > 0.95 and np.mean([r.near_next < 0.15 for r in long]) > 0.95
