"""A text classifier for report classes, trained on the classes of reviewed outlines.

One Bernoulli Naive Bayes per class over the distinct terms of each report
(lower-cased letter runs of three or more).  With ``N_c`` reports of class ``c``
among ``N``, ``n(t)`` reports holding term ``t``, ``n(t, c)`` of them of class ``c``:

    p = (n(t, c) + 1) / (N_c + 2)        q = (n(t) - n(t, c) + 1) / (N - N_c + 2)
    score(d, c) = sum over all terms of log((1 - p) / (1 - q))
                + sum over terms of d of log(p / (1 - p)) - log(q / (1 - q))

A class is likely when its score is positive.  Its frequency is left out, so
common classes are not given to every report.  The model is one row per class,
and one per term and class: few classes, so it grows with the vocabulary.
Everything is aggregations and equi-joins; counts combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tripleloom.operators.joins import bounded_broadcast
from tripleloom.operators.outlines import validate_outlines
from tripleloom.session import checkpoint_dir
from tripleloom.sources.sinks import write_table

TERM = r"\p{L}{3,}"


def report_terms(texts: DataFrame) -> DataFrame:
    """Distinct terms of each report: ``report_id, term``."""
    return (texts.select("report_id", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0))).alias("term")))


def train_class_detector(texts: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit the model on ``texts`` (``report_id, text``) and ``labels`` (``report_id, class_name``).

    ``labelled`` names the labelled reports where some have no class.  Returns
    ``(classes, weights)``: ``class_name, bias`` and ``term, class_name, weight``.
    """
    checkpoint_dir(texts.sparkSession)
    labels = labels.select("report_id", "class_name").distinct()
    labelled = (labels if labelled is None else labelled).select("report_id").distinct()
    texts = texts.join(labelled, "report_id", "left_semi")
    dt = report_terms(texts)
    present = labels.join(texts.select("report_id"), "report_id", "left_semi")
    sizes = present.groupBy("class_name").agg(F.count("*").alias("n_c"))
    # One row holds all classes; every term meets it once.
    classes = sizes.agg(F.collect_list(F.struct("class_name", "n_c")).alias("_c"), F.lit(1).alias("_j"))
    total = texts.agg(F.count("*").alias("n"), F.lit(1).alias("_j"))
    terms = dt.groupBy("term").agg(F.count("*").alias("n_t"), F.lit(1).alias("_j"))
    every = terms.join(F.broadcast(classes), "_j").join(F.broadcast(total), "_j").select("term", "n_t", "n", F.inline("_c"))
    both = dt.join(present, "report_id").groupBy("term", "class_name").agg(F.count("*").alias("n_tc"))
    c = every.join(both, ["term", "class_name"], "left").withColumn("n_tc", F.coalesce("n_tc", F.lit(0)))
    p = (F.col("n_tc") + 1) / (F.col("n_c") + 2)
    q = (F.col("n_t") - F.col("n_tc") + 1) / (F.col("n") - F.col("n_c") + 2)
    c = c.select("term", "class_name", F.log((1 - p) / (1 - q)).alias("absent"), F.log(p / (1 - p)).alias("_p"),
                 F.log(q / (1 - q)).alias("_q")).checkpoint()
    return (c.groupBy("class_name").agg(F.sum("absent").alias("bias")),
            c.select("term", "class_name", (F.col("_p") - F.col("_q")).alias("weight")))


def score_classes(texts: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``report_id, class_name, score`` of every class, for texts with a known term."""
    classes, weights = model
    found = report_terms(texts).join(weights, "term").groupBy("report_id", "class_name").agg(F.sum("weight").alias("_w"))
    return found.join(bounded_broadcast(classes), "class_name").select(
        "report_id", "class_name", (F.col("bias") + F.col("_w")).alias("score"))


def predict_classes(texts: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Predicted classes per report: ``report_id, class_rank, class_name, score``."""
    s = score_classes(texts, model)
    w = Window.partitionBy("report_id").orderBy(F.col("score").desc(), F.col("class_name").asc())
    r = s.withColumn("class_rank", F.row_number().over(w).cast("int"))
    return r.filter((F.col("score") > 0) | (F.col("class_rank") == 1)).select(
        "report_id", "class_rank", "class_name", "score")


def outline_labels(outlines: DataFrame) -> DataFrame:
    """``report_id, class_name`` from valid outlines (``report_id, primary_classes, error``)."""
    ok = outlines.filter(F.col("error").isNull() & F.col("primary_classes").isNotNull())
    return ok.select("report_id", F.explode("primary_classes").alias("class_name")).filter(
        F.col("class_name").isNotNull()).distinct()


def holdout_split(df: DataFrame, fraction_pct: int = 20) -> tuple[DataFrame, DataFrame]:
    """Split by a hash of ``report_id``: ``(train, held_out)``, stable across runs."""
    bucket = F.pmod(F.xxhash64("report_id"), F.lit(100))
    return df.filter(bucket >= fraction_pct), df.filter(bucket < fraction_pct)


def evaluate_class_detector(texts: DataFrame, labels: DataFrame, fraction_pct: int = 20) -> DataFrame:
    """Micro precision, recall and F1 on a held-out share of the labelled reports."""
    train_ids, test_ids = holdout_split(labels.select("report_id").distinct(), fraction_pct)
    model = train_class_detector(texts, labels.join(train_ids, "report_id", "left_semi"))
    test_texts = texts.join(test_ids, "report_id", "left_semi")
    pred = predict_classes(test_texts, model).select("report_id", "class_name")
    truth = labels.join(test_ids, "report_id", "left_semi").join(
        test_texts.select("report_id"), "report_id", "left_semi")
    tp = pred.join(truth, ["report_id", "class_name"], "left_semi").agg(F.count(F.lit(1)).alias("tp"))
    n_pred = pred.agg(F.count(F.lit(1)).alias("predicted"))
    n_true = truth.agg(F.count(F.lit(1)).alias("actual"))
    m = tp.withColumn("_j", F.lit(1)).join(n_pred.withColumn("_j", F.lit(1)), "_j").join(
        n_true.withColumn("_j", F.lit(1)), "_j")
    p = F.col("tp") / F.col("predicted")
    r = F.col("tp") / F.col("actual")
    return m.select("tp", "predicted", "actual", p.alias("precision"), r.alias("recall"),
                    (2 * p * r / (p + r)).alias("f1"))


def reviewed_labels(reviewed_outlines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports with a valid reviewed outline, and their distinct classes, possibly none."""
    calls = reviewed_outlines.select("report_id", F.lit("outline").alias("stage"), F.col("response").isNull().alias("failed"),
                                     F.lit(None).cast("string").alias("error"), "response")
    valid = validate_outlines(calls).filter("error is null")
    return valid.select("report_id"), outline_labels(valid)


def store_model(model: tuple[DataFrame, DataFrame], path: str) -> tuple[DataFrame, DataFrame]:
    """Write a trained model below ``path`` and return it read from there."""
    return tuple(write_table(part, f"{path}/{name}") for part, name in zip(model, ("classes", "weights")))


def read_model(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """A model that ``store_model`` wrote."""
    return tuple(spark.read.parquet(f"{path}/{name}") for name in ("classes", "weights"))


def detect_reviewed_classes(texts: DataFrame, reviewed_outlines: DataFrame, path: str) -> DataFrame:
    """Classes of reports that no reviewer has outlined, and of held-out ones: ``report_id, class_name, score, held_out``.

    Unlabelled reports are judged by a model of all labelled ones.  Every
    fifth labelled report (by id) is judged too, by a model that has not seen
    them, so that the detector can be measured.  ``score`` is the probability
    of the class; only likely classes give a row.  Both models are stored
    below ``path``.
    """
    checkpoint_dir(texts.sparkSession)
    labelled, labels = reviewed_labels(reviewed_outlines)
    labelled, labels = labelled.checkpoint(), labels.checkpoint()
    held_out = F.col("report_id") % 5 == 0

    def judged(model: tuple[DataFrame, DataFrame], texts: DataFrame, held: bool) -> DataFrame:
        likely = score_classes(texts, model).filter("score > 0")
        return likely.select("report_id", "class_name", (1 / (1 + F.exp(-F.col("score")))).alias("score"), F.lit(held).alias("held_out"))

    whole = store_model(train_class_detector(texts, labels, labelled), f"{path}/all")
    part = store_model(train_class_detector(texts, labels.filter(~held_out), labelled.filter(~held_out)), f"{path}/without-held-out")
    return judged(whole, texts.join(labelled, "report_id", "left_anti"), False).union(
        judged(part, texts.join(labelled.filter(held_out), "report_id", "left_semi"), True))


def class_source_quality(reviewed: DataFrame, sources: dict[str, DataFrame], reports: DataFrame) -> DataFrame:
    """How well each source's classes agree with the reviewers': one row per source and class.

    ``reviewed`` and each of ``sources`` hold ``report_id`` and ``class_name``; only reports in ``reports`` count.
    ``agreed``, ``extra`` and ``missed`` count those to which both, only the source or only the reviewer gives
    the class.  ``precision`` and ``recall`` are null where nothing is to be divided by.
    """
    given = reviewed.select("report_id", "class_name", F.explode(F.array(*map(F.lit, sources))).alias("source"), F.lit(1).alias("_r"), F.lit(0).alias("_s"))
    for name, classes in sources.items():
        given = given.unionByName(classes.select("report_id", "class_name", F.lit(name).alias("source"), F.lit(0).alias("_r"), F.lit(1).alias("_s")))
    per_report = given.join(reports.select("report_id").distinct(), "report_id", "left_semi").groupBy("report_id", "source", "class_name").agg(
        F.max("_r").alias("_r"), F.max("_s").alias("_s"))
    counts = per_report.groupBy("source", "class_name").agg(
        F.sum(F.col("_r") * F.col("_s")).alias("agreed"), F.sum(1 - F.col("_r")).alias("extra"), F.sum(1 - F.col("_s")).alias("missed"))
    return counts.select("*", F.try_divide("agreed", F.col("agreed") + F.col("extra")).alias("precision"),
                         F.try_divide("agreed", F.col("agreed") + F.col("missed")).alias("recall"))
