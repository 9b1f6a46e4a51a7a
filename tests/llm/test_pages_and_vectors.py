"""Main text of pages, groups of vectors and components, against plain versions."""

import re

import numpy as np
from pyspark.sql import functions as F

from tripleloom.llm.components import connected_components
from tripleloom.llm.page_examples import LABELLED_PAGES
from tripleloom.llm.page_text import extract_main_text, learn_weights, main_text, tag_cost
from tripleloom.llm.vectors import near_vectors


def marked_text(page: str) -> str:
    parts = re.findall(r"\[\[.*?\]\]", page, re.S)
    return " ".join(" ".join(re.sub("<[^>]*>", "", p)[2:-2].split()) for p in parts)


#: Made up for the test, in layouts that the examples do not have.
UNSEEN = [
    """<body><div class="header menu"><a>News</a></div><main><div class="post"><h1>[[Snow on the pass]]</h1><p>[[The road is
    closed <i>until</i> noon.]]</p><div class="ads"><p>Winter tyres, half price</p></div><ol><li>[[Take the train]]</li></ol></div>
    </main><div class="sidebar"><p>Weather for the week</p></div><footer><p>Pass radio</p></footer></body>""",
    """<body><nav><p>Sections of the paper</p></nav><div class="content"><h2>[[Bread without yeast]]</h2><p>[[Mix flour and soda.]]</p>
    <p>[[Bake <a>at once</a>.]]</p></div><section class="comments"><p>Mine came out flat</p></section><form><p>Reply here</p></form></body>""",
]


def test_weights_hold_for_pages_not_learnt_from():
    weights, cost = learn_weights(LABELLED_PAGES), tag_cost(LABELLED_PAGES)
    for page in LABELLED_PAGES + UNSEEN:
        assert main_text(re.sub(r"\[\[|\]\]", "", page), weights, cost) == marked_text(page)


def test_main_text_of_odd_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>First\n  line<br>goes <b>o</b>n.<p>Second &lt;one&gt;</article>"
    pages = [(1, None), (2, ""), (3, "<p>"), (4, f"<nav><a>Home</a></nav>{article}<footer>&copy; us</footer>"),
             (5, "<article><p>Open <script>var t='</p>'; unclosed"), (6, f"<!-- {article}"), (7, "<article><p>" + "word " * 50_000),
             (8, "<article><p>first</p><svg-icon></svg-icon><button-group><p>second</p></button-group><title-bar></title-bar><p>third</p></article>"),
             (9, "<article><p>first</p><svg class='a>b' /><p>second</p><svg/><p>third<svg a='/'><path/>no</svg></p></article>")]
    df = spark.createDataFrame(pages, "page_id long, html string").withColumn("text", F.lit("replaced"))
    text = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert text[1] == text[2] == text[3] == text[6] == "" and text[5] == "Open"
    assert text[4] == "A & B First line goes on. Second <one>" and len(text[7]) == 249_999
    assert text[8] == text[9] == "first second third"
    assert extract_main_text(df.limit(0)).count() == 0


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tripleloom.llm.vectors.BLOCK_VALUES", 8 * 40)  # several blocks
    rng = np.random.default_rng(7)
    base = rng.normal(size=(30, 8))
    near = np.concatenate([base, base + rng.normal(scale=0.2, size=base.shape), base[:5], 3 * base[:5]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 0.0], [1.0, 0.1]]
    rows += [(100 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({c: F.lit(0) for c in ("id", "size", "node")})
    x = near.astype(float)
    cosine = x @ x.T / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    linked = (cosine >= 0.9) & ~np.eye(len(x), dtype=bool)
    group = np.arange(len(x))
    for _ in x:
        group = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
    expected = {i: (int(n), int(g)) for i, (n, g) in enumerate(zip(linked.sum(axis=1), group))}
    expected |= {100 + i: (0, 100 + i) for i in range(6)} | {106: (1, 106), 107: (1, 106)}
    assert {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df).collect()} == expected
    assert near_vectors(df.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 200)] + [(300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 if i < 50 else 100 if i < 300 else 300 for i in [*range(41), *range(100, 200), 300]}
