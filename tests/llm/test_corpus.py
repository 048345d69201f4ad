"""Repeats, boilerplate lines, mixing, search, classifiers and the pipeline on small made-up tables."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trialframe.llm import byte_language, mixing, repeats, scan_search, site_lines, toxicity


def plain_removal(texts: dict[int, bytes], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        t = texts[i]
        gone = np.zeros(len(t) + 1, bool)
        for a in range(len(t) - length + 1):
            s = t[a:a + length]
            if s in seen:
                gone[a:a + length] = True
            seen.add(s)
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out[i] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("shard", [4_000_000, 3_000])
def test_repeats_equal_a_plain_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    rng = np.random.default_rng(2)
    word = lambda n: " ".join("".join(rng.choice(list("abcdeé"), rng.integers(2, 7))) for _ in range(n))
    passages = [word(n) for n in (18, 25, 40, 90)]
    texts = []
    for _ in range(60):
        parts = [word(rng.integers(1, 30)) for _ in range(3)]
        texts.append(parts[0] + passages[rng.integers(4)] + parts[1] + passages[rng.integers(4)][5:] + parts[2])
    texts += [texts[3], texts[3], texts[5][:150], None, "", "short", "a" * 500, "ab" * 300, "b" + "a" * 180, "x" * 99, "x" * 99, "y" * 100, "y" * 100]
    table = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    want = plain_removal({i * 3: (t or "").encode() for i, t in enumerate(texts)}, 100)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(table).collect()}
    assert got == want


def test_texts_around_a_common_passage_are_compared_in_small_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3_000)
    sizes, whole_groups = spark.sparkContext.accumulator(0), repeats.groups.whole_groups

    def watched(batches, key):
        for table, edges in whole_groups(batches, key):
            sizes.add(int((np.diff(edges) > 3_000 // 168).sum()))
            yield table, edges

    monkeypatch.setattr(repeats.groups, "whole_groups", watched)
    rng = np.random.default_rng(4)
    text = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    passage, tail = text(150), text(90)
    texts = [text(120) + passage + (tail if i % 40 == 7 else "") + text(120) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    want = plain_removal({i: t.encode() for i, t in enumerate(texts)}, 100)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(table).collect()}
    assert got == want and sizes.value == 0


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(b"banana$bananas and bananas" + b"na" * 40, np.uint8)
    ends = np.repeat([30, len(data)], [30, len(data) - 30])
    order = repeats.suffix_array(data, ends)
    suffix = lambda i: data[i:ends[i]].tobytes()
    assert [suffix(i) for i in order] == sorted(suffix(i) for i in range(len(data)))
    shared = repeats.common_prefixes(data, ends, order)
    for k in range(1, len(order)):
        a, b = suffix(order[k - 1]), suffix(order[k])
        assert shared[k] == next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def test_boilerplate_is_judged_per_site(spark):
    rows = [(i, "a", f"Menu\nstory {i}\n\nrare" if i < 2 else f" Menu \nstory {i}") for i in range(20)]
    rows += [(50 + i, "b", f"Menu\nother {i}") for i in range(3)] + [(90, None, "Menu"), (91, "a", None), (92, "a", "Menu"), (92, "a", "")]
    table = spark.createDataFrame(rows, "doc_id long, site string, text string")
    got = {(r.doc_id, r.text): r.n_dropped for r in site_lines.drop_site_boilerplate(table, F.col("site")).collect()}
    assert got[(0, "story 0\n\nrare")] == 1 and got[(5, "story 5")] == 1 and got[(50, "other 0")] == 1
    assert got[(90, "Menu")] == 0 and got[(91, None)] == 0 and (92, "") in got
    html = "<html><head><style>p{}</style><title>T</title></head><body><p>One <b>two</b></p><!-- x --><div>A &amp; B</div></body></html>"
    assert spark.range(1).select(site_lines.visible_lines(F.lit(html))).first()[0] == "T\nOne two\nA & B"


def test_only_block_elements_break_lines(spark):
    pages = [("<p>One\r\ntwo\tthree</p>\n\t<p>four</p><!-- a\nb -->",), ("\t\r\n",), (None,)]
    got = spark.createDataFrame(pages, "html string").select(site_lines.visible_lines(F.col("html"))).collect()
    assert [r[0] for r in got] == ["One  two three\nfour", "", None]


def test_boilerplate_has_one_rule_for_sites_of_every_size(spark):
    rows = [(i, "thirty", f"story {i}" + ("\nmenu" if i < 4 else "") + ("\npair" if i in (7, 8) else "")) for i in range(30)]
    rows += [(100, "copy", "Title\nstory"), (101, "copy", "Title\nstory"), (102, "one", "Menu\nstory"), (103, "two", "Menu\na"), (104, "two", "Menu\nb")]
    table = spark.createDataFrame(rows, "doc_id long, site string, text string")
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(table, F.col("site")).collect()}
    assert all(got[i] == f"story {i}" + ("\npair" if i in (7, 8) else "") for i in range(30))  # 4 of 30 is over a tenth, 2 of 30 is not
    assert [got[i] for i in range(100, 105)] == ["Title\nstory", "Title\nstory", "Menu\nstory", "a", "b"]


def test_boilerplate_equals_a_plain_count_per_site(spark):
    rng = np.random.default_rng(1)  # made-up lines, some of them common on one site and rare on another
    rows = [(i, None if i % 40 == 0 else f"site{int(rng.integers(0, 6)) ** 2 // 6}", "\n".join(f" l{int(x)} " if x % 3 else f"l{int(x)}" for x in rng.geometric(0.08, rng.integers(0, 9))))
            for i in range(300)]
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, site string, text string"), F.col("site")).collect()}
    pages = {}
    for _, site, text in rows:
        pages.setdefault(site, []).append(text)
    for i, site, text in rows:
        def stays(line):
            having = [t for t in pages[site] if line.strip() in {x.strip() for x in t.split("\n")}]
            return not line.strip() or not (len(having) > 0.1 * len(pages[site]) and len(set(having)) > 1)
        assert got[i] == (text if site is None else "\n".join(x for x in text.split("\n") if stays(x)))


def test_mixing_meets_target_shares(spark):
    rows = [(i, "big" if i % 10 else "small", "x" * 10, -1) for i in range(20_000)] + [(None, None, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, copy int")
    out = mixing.mix_to_weights(table, {"big": 1.0, "small": 1.0}).groupBy("source").count().collect()
    share = {r["source"]: r["count"] for r in out}
    assert set(share) == {"big", "small"} and all(abs(n - 10_000) < 500 for n in share.values())
    counts = [r["count"] for r in mixing.mix_to_weights(table, {"small": 1.0}).groupBy("doc_id").count().collect()]
    assert abs(np.var([*counts, *[0] * (2000 - len(counts))]) - 10) < 2  # a Poisson count varies as much as its mean
    assert mixing.mix_to_weights(table.limit(0)).count() == 0


def test_search_recall_and_order(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:110] = x[99]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = scan_search.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, shard_rows=300, query_rows=40).collect()
    hits = 0
    for q in range(0, 1500, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all((-a.score, a.vec_id) < (-b.score, b.vec_id) for a, b in zip(mine, mine[1:], strict=False))
        score = x @ x[q]
        assert all(r.score == pytest.approx(score[r.vec_id]) and r.vec_id != q for r in mine)
        score[q] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(1500), -score.round(12)))[:20].tolist()))
    assert hits / (75 * 20) >= 0.9 and {r.query_id for r in got} == set(range(0, 1500, 20))


@pytest.mark.parametrize("n", [5, 20, 40])
def test_search_of_small_tables_finds_enough(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = scan_search.nearest_by_inner_product(table, F.lit(True)).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(n), min(20, n - 1))


def made_up_texts(n):
    rng = np.random.default_rng(8)
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["quick", "brown", "foxes", "jumps"]}
    return [(i, " ".join(rng.choice(words[lang], rng.integers(3, 60))), lang) for i, lang in enumerate(["aa", "bb"] * n)]


def test_language_network_learns_and_marks_unknown(spark):
    table = spark.createDataFrame([*made_up_texts(60), (900, None, "aa"), (901, "12 34", "aa"), (902, "", None)], "doc_id long, text string, lang string")
    net = byte_language.fit_language_network(table, F.col("doc_id") % 3 != 1)
    got = {r.doc_id: r for r in byte_language.identify_language(table, net).collect()}
    assert np.mean([got[i].lang_pred == got[i].lang for i in range(1, 120, 3)]) > 0.95
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert byte_language.fit_language_network(table.limit(0), F.lit(True)) is None


def test_language_stage_rejects_the_uncertain_and_names_the_unlabelled(spark):
    texts = made_up_texts(150)
    # Made up for the test: half of each language, so neither is likely, and texts without a label.
    mixed = [(900, ("lorem ipsum dolor amet " * 6)[:128] + ("quick brown foxes jumps " * 6)[:128], None, "s", 1)]
    rows = [(i, t, None if i % 10 == 4 else lang, "s", 1) for i, t, lang in texts]
    docs = spark.createDataFrame([*rows, *mixed, (950, "12 34", "aa", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert not set(got) & {900, 950} and len(got) >= 295
    assert all(got[i] == lang for i, _, lang in texts if i in got)
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, bare, "")
    assert kept.count() == 301 and kept.filter("lang is not null").count() == 0


def test_toxicity_generalises_to_new_spellings(spark):
    texts = made_up_texts(80)
    rude = ["grumbulous", "grumbulent", "grumbulist", "ungrumbul"]  # made-up insults that share a stem
    rows = [(i, t + (" " + rude[i % 3] if i % 4 < 2 else ""), i % 4 < 2) for i, t, _ in texts] + [(700, None, False), (701, "", True)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    fresh = spark.createDataFrame([(0, "lorem ipsum grumbulation dolor"), (1, "lorem ipsum dolor amet"), (2, None), (3, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(fresh, model).collect()}
    assert score[0] > 0.5 > 0.3 > score[1] and score[2] == score[3] == 0


def test_copies_of_a_document_get_different_pieces_and_stay_apart(spark, scratch_dir):
    text = "understanding international organisations " * 5
    docs = spark.createDataFrame([(1, text, "en", "s", 1)] * 6 + [(2, None, None, "s", 1)] * 2, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(4).write.parquet(f"{scratch_dir}/mixed")
    mixed = spark.read.parquet(f"{scratch_dir}/mixed")
    made = corpus_pipeline.training_pieces(spark, mixed, "")
    got = made.collect()
    assert len(got) == 8 and len({tuple(r.pieces) for r in got if r.doc_id == 1}) == 6 and all(r.lossless for r in got)
    assert made.collect() == got  # the same rows in the same order
    assert "Exchange" not in made._jdf.queryExecution().executedPlan().toString()


def test_toxic_word_at_the_start_of_a_long_text_is_learned(spark):
    long = " ".join(t for _, t, _ in made_up_texts(60))[:10_000]
    docs = spark.createDataFrame([(i, ("vexatory " if i % 2 else "") + long[i * 7:] + long[:i * 7]) for i in range(60)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    fresh = spark.createDataFrame([(0, "lorem vexatory ipsum"), (1, "lorem ipsum dolor")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(fresh, model).collect()}
    assert score[0] > 0.5 > score[1]


def test_pipeline_stages_keep_columns_and_clean_texts(spark):
    rows = [(i, f"{t} {i} " + " ".join(f"w{i}x{k}" for k in range(20)), lang, f"s{i % 2}", 1) for i, t, lang in made_up_texts(20)]
    rows += [(100, rows[0][1], "aa", "s0", 1), (101, None, "aa", None, None), (102, "!!", "bb", "s1", 2), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, "").persist()
        if k < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if k == 2:
            assert sorted(r.doc_id for r in docs.collect()) == list(range(40))
    assert docs.filter("not lossless").count() == 0 and docs.count() > 0


def test_certainty_is_judged_by_every_text(spark):
    # Made-up texts. Ten English ones are nonsense, which a small sample could miss or overrate.
    rows = [(i, "the cat sat on the mat" if i % 2 else "der hund lief durch den wald", "en" if i % 2 else "de") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = byte_language.train_byte_network([t for _, t, _ in rows[:60]], [x for *_, x in rows[:60]])
    odd = spark.createDataFrame([(1000 + i, "qz", "en") for i in range(10)], docs.schema)
    scores = sorted(r["score"] for r in byte_language.identify_language(docs.union(odd), net).collect())
    usual = int(scores[len(scores) // 100] * 10_000) / 10_000
    for per_label in (1000, 2):  # a small number gives weights, and leaves out no text
        got = byte_language.least_certainty(docs.union(odd), net, F.lit(True), per_label=per_label)
        assert got == pytest.approx(min(usual, (0.5 + usual) / 2), abs=1e-4)
