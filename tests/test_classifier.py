"""The learned class detector against a plain-Python Naive Bayes and on a separable corpus."""

import json
import math
import random
import re

from tripleloom.operators.classifier import detect_reviewed_classes, predict_classes, read_model, score_classes, train_class_detector
from tripleloom.session import fresh_path


def corpus(n=120, seed=7):
    # Made-up reports: each class has its own vocabulary, plus shared filler words.
    rng = random.Random(seed)
    vocab = {"Peel": ["peel", "arm", "angle", "strip"], "Cure": ["cure", "oven", "hours", "heat"],
             "Blend": ["blend", "mixer", "ratio", "polymer"]}
    filler = ["report", "sample", "the", "and", "lab", "result"]
    rows, labels = [], []
    for i in range(n):
        cls = rng.sample(sorted(vocab), rng.choice([1, 2]))
        words = [rng.choice(vocab[c]) for c in cls for _ in range(6)] + rng.sample(filler, 4)
        rows.append((i, " ".join(words)))
        labels += [(i, c) for c in cls]
    return rows, labels


def brute_scores(rows, labels):
    terms = {i: set(re.findall(r"[^\W\d_]{3,}", t.lower())) for i, t in rows}
    vocab = set().union(*terms.values())
    out = {}
    for c in {c for _, c in labels}:
        own = {i for i, k in labels if k == c}
        for i in terms:
            out[i, c] = 0.0
        for t in vocab:
            having = {i for i in terms if t in terms[i]}
            p, q = (len(having & own) + 1) / (len(own) + 2), (len(having - own) + 1) / (len(terms) - len(own) + 2)
            for i in terms:
                out[i, c] += math.log(p / q) if i in having else math.log((1 - p) / (1 - q))
    return out


def test_scores_match_plain_naive_bayes(spark):
    rows, labels = corpus()
    texts = spark.createDataFrame(rows, "report_id bigint, text string")
    lab = spark.createDataFrame(labels, "report_id bigint, class_name string")
    got = {(r.report_id, r.class_name): r.score for r in score_classes(texts, train_class_detector(texts, lab)).collect()}
    want = brute_scores(rows, labels)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-6


def test_held_out_reports_get_their_classes(spark):
    rows, labels = corpus(200)
    train_ids = {i for i, _ in rows if i % 5}
    texts = spark.createDataFrame(rows, "report_id bigint, text string")
    lab = spark.createDataFrame([x for x in labels if x[0] in train_ids], "report_id bigint, class_name string")
    model = train_class_detector(texts, lab)
    held = texts.filter("report_id % 5 = 0")
    pred = {(r.report_id, r.class_name) for r in predict_classes(held, model).collect()}
    truth = {x for x in labels if x[0] % 5 == 0}
    tp = len(pred & truth)
    assert tp / len(pred) >= 0.9 and tp / len(truth) >= 0.9


def test_reviewed_classes_of_held_out_reports(spark):
    """Made-up outlines label most of the corpus; the rest, and every fifth of them, are predicted."""
    rows, labels = corpus(200)
    texts = spark.createDataFrame(rows, "report_id bigint, text string")
    by_report = {i: [c for k, c in labels if k == i] for i, _ in rows}
    outlines = [(i, json.dumps({"primary_classes": by_report[i], "chunks": []}) if i % 7 else "cut off {") for i in by_report if i < 180]
    path = fresh_path(spark, "test-detector")
    found = detect_reviewed_classes(texts, spark.createDataFrame(outlines, "report_id bigint, response string"), path).collect()
    judged = {i for i in by_report if i >= 180 or i % 7 == 0}
    assert {r.report_id for r in found if not r.held_out} <= judged
    assert {r.report_id for r in found if r.held_out} <= {i for i in by_report if i % 5 == 0} - judged
    assert all(0.5 < r.score <= 1 for r in found)
    right = sum(r.class_name in by_report[r.report_id] for r in found)
    assert right / len(found) > 0.9 and right / sum(len(by_report[i]) for i in {r.report_id for r in found}) > 0.9
    assert read_model(spark, f"{path}/all")[0].count() == 3
