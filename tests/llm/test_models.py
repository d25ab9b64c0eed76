"""Language ID, toxicity, main text and secret scan: held-out accuracy and
exact rules."""

import base64
import itertools
import math
import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from clickscope.llm import language, main_text, secrets, toxicity
from clickscope.llm.labelled_pages import PAGES


def test_language_on_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = language.language_id(spark, sf_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_language_of_odd_texts(odd_docs, no_docs):
    languages = {"en": b"the quick brown fox and the lazy dog " * 20, "de": b"der schnelle braune fuchs und der hund " * 20}
    found = {r.doc_id: r.f for r in odd_docs.select("doc_id", language.identify(F.col("text"), languages).alias("f")).collect()}
    assert [found[i].lang for i in (0, 1, 2)] == ["und"] * 3 and found[4].lang == "en"
    assert language.learn_languages(no_docs) == {}
    unknown = odd_docs.select(language.identify(F.col("text"), {})["lang"]).distinct().collect()
    assert [r[0] for r in unknown] == ["und"]


def test_numbers_and_signs_have_no_language(spark):
    languages = {"a": b"one two three", "b": b"eins zwei drei"}
    df = spark.createDataFrame([("²",), ("½ 3",), ("Ⅷ ٣ ①",), ("_ - 7",), ("½ a",)], "text string")
    found = [r[0] for r in df.select(language.identify(F.col("text"), languages)["lang"]).collect()]
    assert found[:4] == ["und"] * 4 and found[4] != "und"


def test_smallest_compressed_text_wins(spark):
    """Scores and choices recomputed from the sizes for each dictionary."""
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=5)) for _ in range(60)] for lang, letters in (("a", "abcdef"), ("b", "defghi"), ("c", "ghijkl"))}
    languages = {lang: " ".join(draw.choices(w, k=900)).encode() for lang, w in words.items()}
    texts = [" ".join(draw.choices(words[draw.choice("abc")], k=30) + draw.choices(words[draw.choice("abc")], k=20)) for _ in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in df.select("text", language.identify(F.col("text"), languages).alias("f")).collect():
        sizes = []
        for lang, content in languages.items():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(level=5, dict_data=known, write_content_size=False, write_dict_id=False)
            sizes.append((len(packer.compress(text.encode())), lang))
        (best, lang), (second, _), _ = sorted(sizes)
        assert found.lang == lang and found.score == pytest.approx(1 - 0.5 ** (1 + second - best))


def test_dictionaries_take_a_part_of_every_text(spark):
    texts = [f"{'x' * 50} " * 20 + chr(97 + i) * 60 + f" {'y' * 50}" * 20 for i in range(20)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    content = language.learn_languages(docs, dictionary_chars=20 * 2101)["en"].decode()
    assert all(chr(97 + i) * 60 in content for i in range(20))


def test_language_of_long_texts(spark):
    """A text is as reliable as its parts, however long it is."""
    draw = random.Random(5)
    words = {lang: ["".join(draw.choices(letters, k=draw.randrange(3, 9))) for _ in range(3000)]
             for lang, letters in (("a", "abcdefghijklm"), ("b", "hijklmnopqrst"))}
    languages = {lang: " ".join(draw.choices(known, k=20_000)).encode() for lang, known in words.items()}
    texts = [(n, " ".join(draw.choices(words["b"], k=n))) for n in (100, 10_000, 1_500_000)]
    df = spark.createDataFrame(texts, "n int, text string")
    found = df.select("n", language.identify(F.col("text"), languages).alias("f")).collect()
    assert {r.n: (r.f.lang, r.f.reliable) for r in found} == {n: ("b", True) for n, _ in texts}


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic is not null")
    right = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    # One in seven of these documents is junk that holds no toxic word at all.
    assert right[1, 1] > 0.8 * (right[1, 1] + right.get((1, 0), 0))
    assert right.get((0, 1), 0) <= 0.01 * right[0, 0]


def test_documents_combine_sentences_by_noisy_or(spark):
    weights, bias = {"bad": 2.0, "worse": 1.5, "fine": -1.0}, -1.5
    text = "So bad. It was fine, bad and worse! Worse? Good. Bad bad bad."
    df = spark.createDataFrame([(text,)], "text string")
    score = df.select(toxicity.toxicity(F.col("text"), toxicity.ToxicityModel(weights, bias))["score"]).first()[0]
    harmless = 1.0
    for marks in (["bad"], ["fine", "bad", "worse"], ["worse"], ["bad"]):
        harmless *= 1 - 1 / (1 + math.exp(-bias - sum(weights[m] for m in marks)))
    assert score == pytest.approx(1 - harmless)


def test_toxic_passages_are_located(spark, odd_docs, no_docs):
    model = toxicity.ToxicityModel({"awful": 9.0, "nasty*": 9.0}, -5.0)
    # Made-up remarks.
    text = "A fine day. You awful person! Good bye. Nastyness again"
    df = spark.createDataFrame([(text,)], "text string")
    found = df.select(toxicity.toxicity(F.col("text"), model).alias("f")).first().f
    assert [text[p.start : p.end].strip() for p in found.passages] == ["You awful person!", "Nastyness again"]
    assert found.score > 0.95
    scores = odd_docs.select(toxicity.toxicity(F.col("text"), model)["score"]).distinct().collect()
    assert [r[0] for r in scores] == [0.0]
    assert toxicity.learn_toxicity(no_docs, no_docs.select("doc_id", F.lit(1).alias("toxic"))).weights == {}


_FIRST = "The council has voted to keep the library open on Sundays, after more than four hundred readers had asked for it. "
_SECOND = "Staff will be paid extra for the day, and a second reading room is to open once the roof has been mended."


@pytest.mark.parametrize(
    "body,text",
    [
        (f"<div><p>{_FIRST * 2}</p><p>{_SECOND}</p></div>", f"{_FIRST * 2}\n{_SECOND}"),
        (f"<div><p><a href=x title=it's>Here</a> isn't all.</p><p>{_FIRST}</p><p>{_SECOND}</p></div>", f"Here isn't all.\n{_FIRST}\n{_SECOND}"),
        (f"<div>{'<br>'.join([_FIRST, _SECOND] * 5)}</div>", " ".join([_FIRST, _SECOND] * 5)),
        (f"<div><a href=a>Home</a> <a href=b>News</a></div><div>{_FIRST}<br><br>{_SECOND}</div>", f"{_FIRST} {_SECOND}"),
        (f"<table><tr><td><a href=a>Home</a></td><td><p>{_FIRST}</p><p>{_SECOND}</p></td></tr></table>", f"{_FIRST}\n{_SECOND}"),
    ],
)
def test_main_text_without_telling_names(body, text):
    found = main_text.extract(f"<html><body>{body}</body></html>", main_text.learn(PAGES))
    assert found == re.sub(" +", " ", text).replace(" \n", "\n").strip()


def test_marginals_equal_enumeration():
    elements = main_text.parse("<div class=a><p>x<p>y<div id=b><ul><li>z</ul></div></div><footer>w</footer>")[0]
    draw = random.Random(3)
    names = {f for e in elements for f in e.features()} | set(main_text._PAIRS.values())
    weights = {name: draw.uniform(-2, 2) for name in sorted(names)}
    total, content = 0.0, [0.0] * len(elements)
    for states in itertools.product((0, 1), repeat=len(elements)):
        score = sum(weights[f] for e, s in zip(elements, states) if s for f in e.features())
        pairs = [(states[e.parent], s) for e, s in zip(elements[1:], states[1:])]
        likelihood = math.exp(score + sum(weights[main_text._PAIRS[p]] for p in pairs if p != (0, 0)))
        total += likelihood
        content = [c + likelihood * s for c, s in zip(content, states)]
    assert len(elements) > 6
    assert main_text.marginals(elements, weights)[0] == pytest.approx([c / total for c in content])


def test_odd_and_empty_page_tables(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (3, "u", "<p")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = df.select(main_text.main_text(F.col("html"), main_text.learn(PAGES)).alias("t"))
    assert len({r.t for r in texts.collect()}) <= 2 and texts.count() == 4
    assert df.where("false").select(main_text.main_text(F.col("html"), {})).count() == 0


def test_main_text_of_varied_pages():
    weights = main_text.learn(PAGES)
    page = """<html><head><title>No</title><style>p{}</style></head><body><header><h1>Site name</h1></header>
    <div class="cookie-banner">We use cookies on this site, please accept them all</div>
    <article><h1>Title &amp; more</h1><p>First<br>line <b>bold<p>Second   line<script>x("</p>")</script><!-- no -->
    <ul><li>one<li>two</ul><aside class="ad">Buy this</aside></article>
    <section id="comments"><div class="comment"><p>I did not like this article at all, not even a bit of it.</p></div></section>
    <footer>Imprint</footer>"""
    assert main_text.extract(page, weights) == "Title & more\nFirst line bold\nSecond line\none\ntwo"
    assert main_text.extract("", weights) == ""


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>No</title><meta charset=utf-8><style>p{}</style><body>",
        "<head><meta name=a content='</head>'><script>'<p>'</script><title>No</title>",
        "<head><title>No</title></head><body><svg viewBox='0 0 1 1'>",
        "<head><title>No</title></head><body><select name=a>",
        "<body><svg><svg><text>No</text></svg>",
        "<body><svg><text>No</text><foreignObject><p>No</p></foreignObject></svg><select><option>No</select>",
    ],
)
def test_main_text_after_missing_end_tags(start):
    """Made-up pages that leave out end tags before their text."""
    text = "The river rose by two metres in the night and flooded the old mill, but nobody was hurt."
    page = f"<html>{start}<header>Site</header><article><h1>Flood</h1><p>{text}</p></article><svg></svg><select></select>"
    assert main_text.extract(page, main_text.learn(PAGES)) == f"Flood\n{text}"


def test_main_text_equals_articles(spark, sf_dir):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    wrong = 0
    for row in main_text.page_texts(spark, sf_dir).collect():
        article = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        blocks = [main_text.unescape(re.sub(r"<[^>]*>", " ", b)).split() for b in re.split(r"</?(?:p|h1)>", article)]
        wrong += row.text != "\n".join(" ".join(b) for b in blocks if b)
        assert row.n_chars == len(row.text)
    assert wrong <= 0.01 * len(pages)


_FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def ratios(spark, sf_dir):
    return secrets.learn_pairs(secrets.labelled_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet")))


def test_secrets_by_form(spark, ratios):
    # Made-up credentials, some too short, touching or inside each other.
    key = "AKIA" + "Q7" * 9
    texts = [
        None, "", "é token = 'abc123xyz' and PASSWORD:short7", "token=abc secret: " + "0f" * 15, key + " " + key[:12],
        "secret=token: abcdefgh", "api_key==abcde, apikey = " + key, "ab" * 11 + " " + "0a" * 12,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in secrets.find_secrets(df, ratios).collect():
        want = [
            (m.start(), kind, m.end())
            for kind, (pattern, group, least) in enumerate(_FORMS.values())
            for m in re.finditer(pattern, row.text or "")
            if len(m[group]) >= least
        ]
        assert [tuple(s) for s in row.by_form] == sorted(want), row.text


def test_random_tokens(spark, ratios):
    draw = random.Random(2)
    made_up = [base64.b64encode(draw.randbytes(24)).decode() for _ in range(100)]
    plain = ["internationalisation-of-things", "donaudampfschifffahrtsgesellschaft", "this_is_a_rather_long_identifier"]
    df = spark.createDataFrame([("x " + t + " y",) for t in made_up + plain], "text string")
    found = [r[0] for r in df.select(F.size(secrets.random_tokens(F.col("text"), ratios))).collect()]
    assert sum(found[:100]) >= 95 and sum(found[100:]) == 0
