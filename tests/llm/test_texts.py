"""Languages, toxicity, grades and page texts on invented rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from levelscope.llm.html_text import best_stretch, extract_main_text, learn_weights, main_text
from levelscope.llm.language import LanguageModel, language_spans, letter_groups, learn_languages, viterbi
from levelscope.llm.quality_classifier import fit_ordinal, grade_texts, learn_grades
from levelscope.llm.toxicity import Lexicon, TermFinder, learn_terms, learn_toxicity, toxicity_scores

SYLLABLES = {"north": "ka ri to ne su".split(), "south": "bo lum dra wen ix".split()}


def invented(rng: random.Random, lang: str, n: int) -> list[str]:
    return ["".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def speech(spark):
    """Documents in two made-up languages."""
    rng = random.Random(1)
    return spark.createDataFrame(
        [(i, " ".join(invented(rng, lang, 60)), lang) for i in range(80) for lang in [("north", "south")[i % 2]]],
        "doc_id long, text string, lang string")


def test_languages_of_mixed_and_odd_texts(spark, speech, odd_texts):
    model = learn_languages(speech)
    rng = random.Random(2)
    mixed = " ".join(invented(rng, "north", 30) + invented(rng, "south", 50))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([mixed, *odd_texts])],
                                 "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in language_spans(docs, model).collect()}
    assert [s["lang"] for s in rows[0]["spans"]] == ["north", "south"]
    assert abs(rows[0]["spans"][1]["start"] - 30) <= 1 and rows[0]["lang_pred"] == "south"
    assert [rows[i]["lang_pred"] for i in (1, 2, 3, 4, 6)] == ["und"] * 5
    assert {rows[i]["lang_pred"] for i in (5, 7, 8, 10)} <= {"north", "south"}
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_words_scored_together_equal_plain_sums():
    weights = np.array([[-1.0, -2.0], [-3.0, -1.0], [0.0, -150.0], [-9.0, -9.0]])
    model = LanguageModel(["one", "two"], {"a": 0, "ab": 1}, {"LATIN": 2}, weights)
    words = ["ab", "", "12", "a-b", "ж", "ab" * 5000]
    scores, letters = model.score(words)
    assert letters.tolist() == [2, 0, 0, 2, 1, 10_000]
    for word, runs, found in zip(words, [["ab"], [], [], ["a", "b"], ["ж"], ["ab" * 5000]], scores):
        plain = np.zeros(2)
        for run in runs:
            plain += sum(weights[model.groups.get(g, 3)] for g in letter_groups(run))
            plain += weights[2] if run[0] in "ab" else 0
        assert np.allclose(found, (plain - plain.max()) / 3, rtol=1e-5), word
    assert [len(x) for x in model.label([[], []])[0]] == [0, 0]


def test_viterbi_equals_plain_search():
    rng = np.random.default_rng(4)
    sizes = np.array([9, 7, 7, 1, 0])
    scores = rng.normal(size=(sizes.sum(), 3)).astype(np.float32)
    starts = np.cumsum(sizes) - sizes
    path = viterbi(scores, starts, sizes, penalty=1.0)
    for start, size in zip(starts, sizes):
        if size:
            own, best = scores[start:start + size], -np.inf
            for code in range(3 ** size):
                labels = np.array([code // 3 ** k % 3 for k in range(size)])
                best = max(best, own[np.arange(size), labels].sum() - np.count_nonzero(np.diff(labels)))
            labels = path[start:start + size]
            assert np.isclose(own[np.arange(size), labels].sum() - np.count_nonzero(np.diff(labels)), best,
                              atol=1e-4)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(6)
    terms = ["grumpf", "blaarg", "blaaxx"]
    lexicon = Lexicon(terms, ["zorq"])
    for _ in range(4000):
        letters = list(rng.choice(terms))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "g", "aa"])
        word = "".join(letters)
        best = min((edits(word, t), t) for t in terms)
        assert lexicon.find(word) == ((best[1], best[0]) if best[0] <= 1 else None)
    assert lexicon.find("zorqian") == ("zorq", 0) and lexicon.find("zorxian") is None


def test_quoted_terms_are_told_apart():
    finder = TermFinder(Lexicon(["grumpf"], []))
    assert finder.hits('they said "you grumpf" again') == [("grumpf", 0, True)]
    assert finder.hits("you Grumpf! and gruumpf") == [("grumpf", 0, False), ("grumpf", 1, False)]


def test_toxic_texts_are_learned_and_found(spark, odd_texts):
    """Made-up insults stand among made-up words."""
    rng = random.Random(7)
    rows = []
    for i in range(300):
        words = invented(rng, "south", 40)
        for _ in range(3 * (i % 5 == 0)):
            words.insert(rng.randrange(40), rng.choice(["grumpf", "blaarg"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert {"grumpf", "blaarg"} <= set(model[0].words)
    new = spark.createDataFrame([(0, "wen lum grumpf dra blaarg", "x"), (1, "wen lum dra", "x"),
                                 *((i + 2, t, "x") for i, t in enumerate(odd_texts))],
                                "doc_id long, text string, terms string")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(new, *model).collect()}
    assert scores[0] >= 0.7 and all(s < 0.7 for i, s in scores.items() if i)


def insulted(spark, insults: list[str]):
    """Texts of made-up words, every third with made-up insults."""
    rng = random.Random(11)
    rows = []
    for i in range(300):
        words = invented(rng, "south", 40)
        for _ in range(3 * (i % 3 == 0)):
            words.insert(rng.randrange(40), rng.choice(insults))
        rows.append((" ".join(words), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "text string, toxic int")


def test_inflected_terms_are_found_misspelled(spark):
    lexicon = learn_terms(insulted(spark, ["grumpf" + end for end in ("", "s", "er", "ing", "ish", "ette")]))
    assert lexicon.stems == ["grump"] and lexicon.find("grumpfolo") == ("grump", 0)
    assert lexicon.find("grmpf") == ("grumpf", 1) and lexicon.find("gruumpfing") == ("grumpfing", 1)


def test_short_terms_are_learned(spark):
    lexicon = learn_terms(insulted(spark, ["gz", "vrk"]))
    assert lexicon.words == ["gz", "vrk"] and lexicon.stems == []
    assert lexicon.find("gz") == ("gz", 0) and lexicon.find("gzz") is None


def test_no_labels_leave_a_usable_model(spark, speech):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity_scores(speech, *learn_toxicity(speech, labels)).where("score >= 0.7").count() == 0
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    assert grade_texts(speech, learn_grades(speech, ratings)).count() == 80


def test_words_of_like_shape_are_told_apart(spark):
    """Made-up reviews that differ in one long word."""
    rng = random.Random(12)
    rows = [(i, " ".join([*invented(rng, "south", 30), ("worthless", "excellent")[i % 2]]), i % 2)
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = learn_grades(docs.drop("grade"), docs.select("doc_id", "grade"))
    same = " ".join(invented(rng, "south", 30))
    new = spark.createDataFrame([(0, f"{same} worthless"), (1, f"{same} excellent")], "doc_id long, text string")
    grades = {r["doc_id"]: r["expected_grade"] for r in grade_texts(new, model).collect()}
    assert grades[0] < 0.5 < grades[1]


def test_ordinal_thresholds_are_ordered_and_grades_recovered():
    rng = np.random.default_rng(8)
    hidden = rng.normal(size=600)
    grades = np.digitize(hidden + 0.1 * rng.normal(size=600), [-0.5, 0.7])
    model = fit_ordinal([(np.array([3]), np.array([h])) for h in hidden], grades)
    assert model.thresholds[0] < model.thresholds[1]
    expected = model.tails(hidden * model.weights[3]).sum(axis=1)
    assert (np.rint(expected) == grades).mean() > 0.85


PAGE = """<html><head><title>Made up</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
<div class="ad">Buy this now and never look back again</div><article><h1>A &amp; B</h1><p>First <b>bold
</b> line.<p>Second<br>line &copy; here.<aside>See more</aside></article><form>Name</form>
<div class="comments"><p>Nice article, I liked it a lot</p></div><footer>Imprint of the site</footer></body>"""


def test_article_is_extracted(spark):
    assert main_text(PAGE, {"div.ad": -5.0}) == "A & B\nFirst bold line.\nSecond line © here."
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (5, "plain words", "x")],
                                  "page_id long, html string, text string")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(pages, {}).collect()}
    assert [texts[i] for i in (2, 3, 4, 5)] == ["", "", "", "plain words"]


def test_articles_in_divs_and_with_lists_are_whole(spark):
    """The weights come from made-up pages with lists and divs only around the article."""
    learned = """<body><nav><ul><li>Home</li></ul></nav><div class="ad">Buy this</div><div><ul><li>Top of page
    </li></ul></div><article><p>Some words of an article.</p></article></body>"""
    weights = learn_weights(spark.createDataFrame([(i, learned) for i in range(200)], "page_id long, html string"))
    first, last = "one two three four five six", "seven eight nine ten eleven twelve"
    text = f"<p>{first}</p><ul><li>{first}</li><li>{last}</li></ul><p>{last}</p>"
    for page in (f"<body><div>{text}</div></body>", f"<body><article>{text}</article></body>"):
        assert main_text(page, weights) == "\n".join([first, first, last, last])


def test_parts_that_hold_the_article_are_kept():
    """Made-up pages whose wrappers are called like parts beside an article."""
    words = "one two three four five six seven eight nine ten"
    text = f"<p>{words}</p><p>{words}</p>"
    menu = "<nav><a>Home</a></nav><div class=share>Send this to all your friends</div>"
    for page in (f'<body class="single right-sidebar">{menu}{text}</body>',
                 f'<article class="post comments-open">{text}</article>{menu}',
                 f"<form>{menu}<div>{text}</div></form>", f"<head><title>x</title><body>{text}",
                 f'<div class="has-sidebar">{menu}<main>{text}</main></div>',
                 f'<div>{text}</div><div id="comments"><p>{words}</p><p>{words}</p><p>{words}</p></div>'):
        assert main_text(page, {}) == f"{words}\n{words}", page


def test_best_stretch_equals_plain_search():
    rng = random.Random(9)
    for _ in range(300):
        scores = [rng.randrange(-5, 6) for _ in range(rng.randrange(9))]
        start, end = best_stretch(scores)
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a in range(len(scores))
                                                    for b in range(a + 1, len(scores) + 1))])


@pytest.mark.parametrize("page, text", [
    # Made-up pages: names that only contain a part's name, stray quotes, an article's own header.
    ('<article><p>One two.</p><section id="related-work"><p>Three four five.</p></section>'
     '<div class="social-history"><p>Six seven eight.</p></div></article>', "One two.\nThree four five.\nSix seven eight."),
    ("<article><p title=don't>One two.</p><p>It's three.</p></article>", "One two.\nIt's three."),
    ("<article><header><h1>A headline</h1></header><p>One two three.</p></article>",
     "A headline\nOne two three."),
    ('<article><p>One <a href="x>link</a> two three.</p></article>', "One link two three."),
    ('<article><p>One two three.</p><div class="related-posts"><p>Other</p></div></article>', "One two three."),
])
def test_text_is_not_lost(page, text):
    assert main_text(page, {}) == text


@pytest.mark.parametrize("page", ["a <b " * 200_000 + '="', '<p a="' * 170_000, "<p a='x' b=\"y>" * 70_000])
def test_damaged_pages_take_linear_time(page):
    start = time.process_time()
    main_text(page, {})
    assert time.process_time() - start < 5  # a tenth of a second; minutes if it were quadratic
