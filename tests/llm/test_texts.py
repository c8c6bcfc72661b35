"""Benchmark passages, page text, sharding and the learned operators; all texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopflow.llm import queries
from shopflow.llm.decontaminate import decontaminate, mark_benchmark_passages
from shopflow.llm.language import fit_languages, identify_languages
from shopflow.llm.pages import extract_text, main_text
from shopflow.llm.quality import importance_weights, sample_by_importance
from shopflow.llm.sharding import shard_documents
from shopflow.llm.toxicity import fit_toxicity, score_toxicity

ITEM = "what is the name of the tall bird that lives by the long river"


def test_benchmark_windows_match_brute_force(spark, monkeypatch):
    benchmark = [("q1", ITEM), ("q2", "Two words"), ("q3", "..."), ("q4", None), ("q5", ITEM.upper()), (None, "a nameless item")]
    texts = [
        f"Before. {ITEM.title()}! After", " ".join(ITEM.split()[:9]), " ".join(ITEM.split()[2:13]) + " x",
        "these two-words here", "nothing", "", None, "two", "é two words é", "A nameless item!", "A nameless item!",
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(tuple(w[k : k + 10]), q) for q, t in benchmark if (w := words(t)) for k in range(max(1, len(w) - 9))}
    expected = {}
    for i, text in enumerate(texts):
        own = words(text)
        found = [(k, w, q) for w, q in windows for k in range(len(own)) if tuple(own[k : k + len(w)]) == w]
        inside = {k + j for k, w, _ in found for j in range(len(w))}
        expected[i] = (len(own), len(inside), sorted({q for *_, q in found if q}))
    table = spark.createDataFrame(benchmark, "item_id string, text string")
    for block in (1 << 25, 40):  # the second scans the benchmark in several passes
        monkeypatch.setattr("shopflow.llm.decontaminate.BLOCK_BYTES", block)
        got = mark_benchmark_passages(docs, table).collect()
        assert {r.doc_id: (r.n_words, len(r.hits), r.items) for r in got} == expected
    assert {r.doc_id for r in decontaminate(docs, table).collect()} == {i for i, e in expected.items() if not e[1]}
    cut = {r.doc_id: r.text for r in decontaminate(docs, table, remove="spans").collect()}
    assert cut[0] == "Before. ! After" and cut[3] == "these  here" and cut[6] is None and len(cut) == len(texts)


PROSE = "It was the first day of the year and all of the people in the town were on the way to the river to see the boats. "

POLISH = (
    "Pierwszego dnia roku wszyscy mieszkańcy miasteczka poszli nad rzekę, żeby zobaczyć łódki. "
    "Było zimno, ale nikt nie chciał wracać do domu przed zachodem słońca."
)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<p>a &amp;lt; b<br>c</p><p> d\n e</p>", "a &lt; b c\nd e"),
        ("<nav><a>x</a></nav><article><h1>T</h1><p>one<script>'</p>'</script></p></article><footer>f</footer>", "T\none"),
        (f"<ul><li><a>Home</a></ul><div><h2>Boats</h2><p>{PROSE * 2}</p><p>Yes.</p></div><div class=comments><p>{PROSE * 2}</p></div>",
         f"Boats\n{(PROSE * 2).strip()}\nYes."),
        ('<p>a</p><svg class="i"/><p>b</p><math x=\'/\'/>c<svg><text>no</text></svg>', "a\nb\nc"),
        ("<math-renderer>a</math-renderer> <title-card>b</title-card> <object-view>c</object-view>", "a b c"),
        ('<p class="social-science">a</p><p id="tags-of-war">b</p><p class="comment-list">c</p><p id="ads_2">d</p>', "a\nb"),
        ("<form><article>kept</article><label>name</label></form>", "kept"),
        ("<!-- open <p>never shown", ""),
        (f"<nav>Menu</nav><div><h1>Łódki</h1><p>{POLISH}</p><p>Tak.</p></div><footer>f</footer>", f"Łódki\n{POLISH}\nTak."),
        ("<nav>菜单</nav><div><p>河上的船很慢。</p></div><footer>页脚</footer>", "河上的船很慢。"),
        (f"<div><p>{PROSE * 2}</p></div><div><p>{'lamp chair table ' * 10}</p></div>", (PROSE * 2).strip()),
        ("<article><p>See</p><ul><li><a>the first source</a></li></ul><nav><a>x</a></nav></article>", "See\nthe first source"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_extracted_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>é</p>", "old")], "page_id long, html string, text string")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_text(pages).orderBy("page_id").collect()] == [(1, "", 0), (2, "é", 1)]


def test_shards_are_equal_and_keep_copies_together(spark):
    copies = F.when(F.col("id") < 700, F.lit("one text of many copies")).otherwise(
        F.repeat(F.concat(F.lit("w"), (F.col("id") / 2).cast("int").cast("string")), (F.col("id") % 50).cast("int"))
    )
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), copies.alias("text"))
    rows = shard_documents(docs, shards=7).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 2000 and set(sizes) == set(range(7))
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(docs.limit(0), shards=7).count() == 0
    assert {r.shard for r in shard_documents(docs.limit(1), target_bytes=1000).collect()} == {0}


def test_languages_and_rejection(spark):
    rows = [(k, f"the house and the garden {k}", "en") for k in range(20)] + [(k + 20, f"das haus und der garten {k}", "de") for k in range(20)]
    model = fit_languages(spark.createDataFrame([*rows, (99, None, "xx"), (98, "lost", None)], "doc_id long, text string, lang string"))
    odd = [(1, "und das haus"), (2, "and the house"), (3, None), (4, "12 !"), (5, "Привет всем")]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["de", "en", "und", "und"]
    assert [got[k].rejected for k in (1, 2, 3, 4, 5)] == [False, False, True, True, True]
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    got = identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), nothing).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.rejected) for r in got] == [("und", k in (3, 4)) for k in (1, 2, 3, 4, 5)]


# The last two are made up: letters at random, and a piece of a program.
FOREIGN = [
    "Il gatto dorme sul divano mentre la pioggia cade sulla città e i bambini giocano in casa con i loro amici",
    "De kat slaapt op de bank terwijl de regen op de stad valt en de kinderen thuis spelen met hun vrienden",
    POLISH,
    "xqzjv kwpfh zzgtr bvnmq wplkj hgfds qazwsx edcrfv tgbyhn ujmikol plokmijn rvtcy ybunim okcpl wxesz drhtf gyjhu",
    "def main(argv): for i in range(len(argv)): print(argv[i], file=sys.stderr); return 0 if x else None; class Foo(Bar)",
]


def test_foreign_and_senseless_texts_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = fit_languages(docs)
    foreign = spark.createDataFrame(list(enumerate(FOREIGN)), "doc_id long, text string")
    assert identify_languages(foreign, model).where("rejected").count() == len(FOREIGN)
    known = identify_languages(docs.where("lang is not null and text rlike '[A-Za-z]'"), model)
    assert known.where("rejected").count() == 0


def test_importance_sample_draws_exactly_k_and_prefers_the_target(spark):
    rows = [(k, "good words in a row " * 5 if k % 2 else "bad&&& w0rds%%% here$$$ " * 5) for k in range(200)] + [(500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weighted = importance_weights(docs, docs.where("doc_id % 2 = 1"))
    for k in (0, 50, 100, 201, 999):
        chosen = [r for r in sample_by_importance(weighted, k).collect() if r.selected]
        assert len(chosen) == min(k, 201)
        if k == 50:
            assert all(r.doc_id % 2 for r in chosen)


def test_toxicity_recognises_forms_it_has_not_seen(spark):
    forms = ["blorkan", "blorkis", "blorkem", "blorkul", "blorkot"]  # an invented insult with many endings
    texts = [(k, f"the boats on the river are slow and {forms[k % 4]} {forms[k // 2 % 4]} red", 1) for k in range(80)]
    texts += [(k + 100, "the boats on the river are slow and the blue ones are red", 0) for k in range(200)]
    texts += [(k + 400, "a black blossom and a blouse", 0) for k in range(100)]
    model = fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string, label int"))
    new = [(1, f"the river {forms[4]} is {forms[4]} slow"), (2, "the red boats are slow and blue"), (3, None)]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got[1] > 0.5 > got[2] and got[3] < 0.5
    silent = fit_toxicity(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), silent).first().score == 0


def test_many_mild_words_together_are_toxic(spark):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghijklmnop", k=7)) for _ in range(1000)]
    # No word is an insult, but a tenth of them are three times as frequent in toxic texts.
    texts = [(k, " ".join(draw.choices(words, [1 + 2 * (k % 2)] * 100 + [1] * 900, k=300)), k % 2) for k in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    scored = score_toxicity(docs.where("doc_id >= 400"), fit_toxicity(docs.where("doc_id < 400"))).collect()
    assert sum((r.score > 0.5) == (r.label == 1) for r in scored) >= 0.95 * len(scored)


def test_toxicity_learns_from_a_bounded_sample(spark):
    word = F.translate(F.col("id").cast("string"), "0123456789", "ghijklmnop").alias("text")
    docs = spark.range(300).select(F.col("id").alias("doc_id"), word, (F.col("id") % 2).cast("int").alias("label"))
    assert 0 < len(fit_toxicity(docs, most=50).words) <= 50 < 200 < len(fit_toxicity(docs).words)


def test_toxicity_looks_at_whole_words(spark):
    # Invented insults: late in a long compound, and inside a sentence without spaces.
    slow, river = ("boatsontheriverare{}", "河上的船都很{}而且今天的天气非常好我们去看看吧")
    texts = [(k, (slow if k % 2 else river).format(("zorbig", "笨蛋")[k % 2 == 0] if k % 3 else ("slowly", "漂亮")[k % 2 == 0]), int(k % 3 > 0)) for k in range(240)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, label int")
    scored = score_toxicity(docs, fit_toxicity(docs)).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in scored)


def test_held_out_documents_are_recognised(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    languages = queries.predicted_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    toxic = queries.toxicity_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert toxic.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
