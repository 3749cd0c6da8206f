"""Pages, languages, benchmark passages, secrets, sketches and toxicity."""

import random

from pyspark.sql import functions as F

from quayflow.llm import decontaminate, language, pages, secrets, sketches, toxicity

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home %d</a></nav>
<div class="promo-box">Buy %d</div><div><p>Same words everywhere</p></div><div class="entry"><h1>Title %d &amp; more</h1><p>First&nbsp;  <b>part</b><br>of %d
<p>Second <script>var x = "</p>"</script>part</div><div id="comments"><p>Nice %d</p></div><form>Search</form><footer>&copy; %d</footer>"""


def test_page_text():
    assert pages.main_text('<main><header><h1>A &lt;b&gt;</h1></header><ul><li>1<li>2</ul><aside>x</aside></main><p>y') == "A <b>\n1\n2"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav><!-- open") == ""
    assert pages.main_text("just text < 3") == "just text < 3"


def test_only_hidden_elements_are_left_out():
    for shown in ('style="overflow-x:hidden"', 'aria-hidden="false"', "data-hidden=1", "title='so hidden = x'", 'style="hidden'):
        assert pages.main_text(f"<body {shown}><p>Text</p></body>") == "Text"
    for hidden in ("hidden", 'class="a"HIDDEN', 'hidden=""', 'aria-hidden = "true"', "id=a/b hidden"):
        assert pages.main_text(f"<div {hidden}>Gone</div><p>Text") == "Text"


def test_branches_that_say_the_same_on_every_page_go(spark):
    rows = [(i, f"https://site.example/{i}", PAGE % ((i,) * 6)) for i in range(40)] + [(40, None, None), (41, "https://other.example/", "<p>Same words everywhere")]
    found = {r["page_id"]: r["text"] for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} & more\nFirst part of {i}\nSecond part" for i in range(40))
    assert found[40] == "" and found[41] == "Same words everywhere"


def test_languages(spark):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi", "su"], "bb": ["strem", "plun", "grif"], "cc": ["éa", "ouè", "çi"]}
    speak = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(n))
    rows = [(i, speak(lang := "abc"[i % 3] * 2, 30), lang) for i in range(90)] + [(90, None, "aa"), (91, "123 !", "bb"), (92, speak("aa", 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.document_languages(docs).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] for i in range(90))
    assert found[90]["lang_pred"] == found[91]["lang_pred"] == "und" and found[92]["lang_pred"] == "aa"
    assert {r["lang_pred"] for r in language.document_languages(docs.where("lang is null")).collect()} == {"und"}


def test_code_lengths_are_those_of_probabilities(spark):
    docs = spark.createDataFrame([(1, "abracadabra", "x"), (2, "banana bandana", "x")], "doc_id long, text string, lang string")
    _, bits = language.train(docs).tabulate()
    assert abs((2.0 ** -bits.reshape(-1, 256).astype(float)).sum(1) - 1).max() < 1e-4


def test_benchmark_passages(spark):
    words = [f"w{i}" for i in range(60)]
    items = [(1, " ".join(words[:20])), (2, "Short item"), (3, None), (4, "!!"), (10, " ".join(words[5:30]))]
    texts = [" ".join(words[:13]).upper(), " ".join(words[:12]), "a short, ITEM! and more", None, "", "x " * 300 + " ".join(words[3:20]), " ".join(words)]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [(13, 13, ["1"], True), (12, 0, [], False), (5, 2, ["2"], True), (0, 0, [], False), (0, 0, [], False), (317, 17, ["1", "10"], True), (60, 30, ["1", "10"], True)]
    for block_words in (3, 1000):
        found = decontaminate.find_passages(docs, benchmark, block_words=block_words)
        assert [tuple(r) for r in found.orderBy("doc_id").select("n_words", "n_hit", "items", "contaminated").collect()] == expected
    cut = {r["doc_id"]: r["text"] for r in decontaminate.cut_passages(found).collect()}
    assert cut[0] == "" and cut[2] == "a ! and more" and cut[3] is None and cut[1] == texts[1]


def test_secrets(spark):
    # All credentials here are made up for the test.
    key, token = "AKIA" + "QWERTY1234567890", "0123456789abcdef" * 2
    rows = [(i, f"é {key} x", f"owner{i}") for i in range(4)]
    rows += [(10, f'token: pass API_key = "q1w2e3r4" {token}', "a"), (11, None, None), (12, "", "a"), (13, "Zx9Kq2LmN8vB4tR7yU1pW5", "b")]
    found = {r["doc_id"]: r for r in secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[0]["spans"] == "access:2:22" and (found[0]["n_live"], found[0]["n_example"]) == (0, 1)
    text = rows[4][1]
    assert found[10]["spans"] == f"assign:{text.index('API')}:{text.index(chr(34), 24 + 4)},hex:{text.index(token)}:{len(text)}"
    assert found[11]["spans"] == found[12]["spans"] == "" and found[13]["spans"] == "bare:0:22"


def test_sketches(spark):
    rng = random.Random(6)
    words = [str(rng.randrange(10**6)) for _ in range(4000)]
    long, part, other = " ".join(words), " ".join(words[1000:2000]), " ".join(words[::-1])
    rows = spark.createDataFrame([(long, part, other, None, "")], "a string, b string, c string, d string, e string")
    s = {name: sketches.sketch(F.col(name)) for name in rows.columns}
    near = rows.select(sketches.likeness(s["a"], s["b"]), sketches.likeness(s["a"], s["c"]), sketches.likeness(s["d"], s["e"]), sketches.likeness(sketches.merged(s["b"], s["c"]), s["c"])).first()
    assert near[0] > 0.95 and near[1] < 0.05 and near[2] == near[3] == 1
    assert abs(rows.select(F.size(s["a"])).first()[0] - 4000 / sketches.SCALE) < 100


def test_toxicity(spark):
    rng = random.Random(7)
    ordinary, bad = ["".join(rng.choices("abcdeilmnorstu", k=rng.randrange(2, 8))) for _ in range(300)], ["glorkish", "vexomatic", "snarfle"]
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(ordinary, k=60)
        if i % 3 == 0:
            for word in rng.choices(bad, k=4):
                words.insert(rng.randrange(60), word)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(rows + [(600, None), (601, "")], "doc_id long, text string")
    marked = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity.document_toxicity(docs, marked).collect()}
    held_out = [i for i in range(600) if found[i]["held_out"]]
    assert sum(found[i]["predicted"] == labels[i][1] for i in held_out) >= 0.97 * len(held_out) > 100
    assert found[600]["predicted"] == found[601]["predicted"] == 0
    assert {r["score"] for r in toxicity.document_toxicity(docs, marked.limit(0)).collect()} == {0.0}


def test_toxicity_by_frequency(spark):
    """In one of two languages toxic texts only repeat a stem that others have as well."""
    rng = random.Random(8)
    languages = [["".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(300)] for letters in ("abcdeilmnorstu", "éfghjkpqvwxyzß")]
    rows, labels = [], []
    for i in range(900):
        toxic, other = i % 3 == 0, i % 4 == 0
        words = rng.choices(languages[other], k=80)
        # Both words are made up for the test.
        added = ["kréväx" + rng.choice(languages[1]) for _ in range(8 if toxic else rng.randrange(2))] if other else ["glorkish"] * 3 * toxic
        for word in added:
            words.insert(rng.randrange(80), word)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    found = toxicity.document_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    held_out = [r for r in found.collect() if r["held_out"] and r["doc_id"] % 4 == 0]
    assert sum(r["predicted"] == labels[r["doc_id"]][1] for r in held_out) >= 0.95 * len(held_out) > 50
