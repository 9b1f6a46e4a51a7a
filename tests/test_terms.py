"""Terms and cues found by join against regular expressions, nested and overlapping ones included."""

import random
import re
import time

from pyspark.sql import functions as F

from tripleloom.operators import rules as R
from tripleloom.operators.terms import find_terms

WORDS = ["ab", "a", "b", "é", "7", "-", " ", "  ", "(", "."]


def made_up(rng, most):
    return "".join(rng.choices(WORDS, k=rng.randint(1, most)))


def places(term, text, overlapping=False):
    letter = r"[^\W\d_]"
    pattern = rf"(?<!{letter}){re.escape(term)}(?!{letter})"
    return [m.start() for m in re.finditer(f"(?={pattern})" if overlapping else pattern, text)]


def test_class_scores_equal_regular_expressions(spark):
    rng = random.Random(6)
    texts = [(i, made_up(rng, 40)) for i in range(60)] + [(60, "a b a b a")]
    terms = {(c, t.lower()): w for c, t, w in [("X", "a b a", 5)] + [(rng.choice("XYZ"), made_up(rng, 4), 2) for _ in range(60)] if t.strip()}
    found = R.detect_classes(spark.createDataFrame(texts, "report_id long, text string"),
                             spark.createDataFrame([(c, t.upper(), w) for (c, t), w in terms.items()], "class_name string, term string, weight int"))
    expected = {}
    for i, text in texts:
        for (c, t), w in terms.items():
            if n := len(places(t, text)):
                expected[i, c] = expected.get((i, c), 0) + n * w
    assert {(r.report_id, r.class_name): r.score for r in found.collect()} == expected


def test_nested_and_overlapping_cues(spark):
    cues = spark.createDataFrame([("has number", "p1", "literal"), ("number", "p2", "literal"), ("Number of", "p3", "literal"),
                                  ("shear of", "m1", "measurement"), ("of steel is", "m2", "measurement"), ("is", "m3", "measurement"), ("%", "m4", "measurement")],
                                 "cue string, predicate string, kind string").withColumns({"target_class": F.lit("T"), "weight": F.lit(0.5)})
    lines = spark.createDataFrame([(1, 0, 0, "Test_1 has number of 12-3. shear of steel is 4 MPa 5 % 6"), (1, 0, 1, "Test_2 NUMBER x")],
                                  "report_id long, chunk_pos int, line_pos int, line string")
    mentions = R.mentions_with_lines(lines, spark.createDataFrame([], "alias string, entity_id string, entity_class string"))
    literals = R.extract_literals(lines, mentions, cues).collect()
    assert sorted((r.subject, r.predicate, r.object) for r in literals) == [
        ("Test_1", "p1", "of"), ("Test_1", "p2", "of"), ("Test_1", "p3", "12-3"), ("Test_2", "p2", "x")]
    units = spark.createDataFrame([("MPa",)], "alias string")
    measured = R.extract_measurements(lines, mentions, cues, units).collect()
    assert sorted((r.predicate, r.value, r.unit) for r in measured) == [("m2", 4.0, "MPa"), ("m4", 6.0, None)]


def test_many_terms_take_little_longer(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(10_000)]
    texts = spark.createDataFrame([(i, " ".join(rng.choices(words, k=400))) for i in range(400)], "report_id long, text string")
    taken = []
    for n in (100, 100, 10_000):  # the first run warms up
        terms = spark.createDataFrame([("C", w, 1) for w in words[:n]], "class_name string, term string, weight int")
        start = time.time()
        R.detect_classes(texts, terms).write.format("noop").mode("overwrite").save()
        taken.append(time.time() - start)
    assert taken[2] < 3 * taken[1] + 1, taken


def test_mentions_are_found_line_by_line(spark):
    lines = spark.createDataFrame([(1, 0, 0, "(A-1) steel, STEEL Test_12 xTest_3 Test_4a Test_5")], "report_id long, chunk_pos int, line_pos int, line string")
    aliases = spark.createDataFrame([("steel", "S", "M"), ("(a-1)", "A", "M"), ("est", "E", "M")], "alias string, entity_id string, entity_class string")
    found = R.mention_candidates(lines, aliases)
    assert sorted((r.start, r.end, r.surface, r.entity_id) for r in found.collect()) == [
        (0, 5, "(A-1)", "A"), (6, 11, "steel", "S"), (13, 18, "STEEL", "S"), (19, 26, "Test_12", "Test_12"), (43, 49, "Test_5", "Test_5")]
    # Only mentions leave their task, not every word of every line.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_long_texts_are_searched_in_blocks(spark):
    rng = random.Random(9)
    words = WORDS + ["\U0001d400", "😀", "İ", "K", "ab", "cab"]
    texts = [(i, "".join(rng.choices(words, k=rng.randint(900, 1700)))) for i in range(12)]
    terms = ["ab", "a b", "k", "-", "é", "\U0001d400", "i̇", "😀", "ab" + " a" * 40]
    texts.append((12, ("x" * 498) + " ab" + " a" * 40 + " ab"))
    found = find_terms(spark.createDataFrame(texts, "id long, text string"), "text", spark.createDataFrame([(t,) for t in terms], "term string"))
    expected = set()
    for i, text in texts:
        for t in terms:
            for at in range(len(text)):
                end = next((e for e in range(at + 1, len(text) + 1) if len(text[at:e].lower()) >= len(t)), at)
                if text[at:end].lower() == t and not text[at - 1:at].isalpha() and not text[end:end + 1].isalpha():
                    expected.add((i, t, at))
    assert {(r.id, r.term, r.start) for r in found.select("id", "term", "start").collect()} == expected


def test_names_may_cross_blocks(spark):
    line = "-" * 490 + " Synthesis_" + "1" * 900 + " Test_2"
    lines = spark.createDataFrame([(1, 0, 0, line)], "report_id long, chunk_pos int, line_pos int, line string")
    found = R.mention_candidates(lines, spark.createDataFrame([], "alias string, entity_id string, entity_class string"))
    assert sorted((r.start, r.surface) for r in found.collect()) == [(491, "Synthesis_" + "1" * 900), (1402, "Test_2")]


def test_only_lines_with_mentions_are_searched_for_cues(spark):
    cues = spark.createDataFrame([("has number", "p", "literal", "T", 0.5)], "cue string, predicate string, kind string, target_class string, weight double")
    lines = spark.createDataFrame([(1, 0, i, line) for i, line in enumerate(["Test_1 has number 5", "it has number 6", "has number 7 Test_2"])],
                                  "report_id long, chunk_pos int, line_pos int, line string")
    mentions = R.mentions_with_lines(lines, spark.createDataFrame([], "alias string, entity_id string, entity_class string")).localCheckpoint()
    found = R.extract_literals(lines, mentions, cues)
    assert [(r.subject, r.object) for r in found.collect()] == [("Test_1", "5")]
    # Triples come from the mentions alone: no other table is shuffled or joined to them.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Window" not in plan


def test_mentions_of_a_line_are_brought_together_once(spark):
    cues = spark.createDataFrame([("on", "p", "relation", "T", 0.5), ("is", "q", "literal", "T", 0.5)],
                                 "cue string, predicate string, kind string, target_class string, weight double")
    lines = spark.createDataFrame([(1, 0, 0, "Test_1 on Test_2  ON Test_3 is é4"), (1, 0, 1, "on Test_4"), (None, 0, 0, "Test_5 on Test_6 is 7")],
                                  "report_id long, chunk_pos int, line_pos int, line string")
    mentions = R.mentions_with_lines(lines, spark.createDataFrame([], "alias string, entity_id string, entity_class string")).localCheckpoint()
    relations, literals = R.extract_relations(mentions, cues), R.extract_literals(lines, mentions, cues)
    assert sorted((r.subject, r.object) for r in relations.collect()) == [("Test_1", "Test_2"), ("Test_2", "Test_3"), ("Test_5", "Test_6")]
    assert [(r.subject, r.object) for r in literals.collect()] == [("Test_3", "é4")]
    for found in (relations, literals):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(report_id" not in plan and "Window" not in plan


def test_scores_read_the_triples_once(spark):
    rows = spark.createDataFrame([(1, 0, "a", "p", "b", 0.5), (1, 0, "a", "p", "b", 0.2), (1, 1, "a", "p", "b", 0.4), (1, 1, "a", "p", None, 0.3),
                                  (None, 0, "a", "p", "b", 0.1)], "report_id long, chunk_pos int, subject string, predicate string, object string, confidence double")
    scored = R.score_confidence(rows)
    assert sorted((r.confidence, round(r.score, 9)) for r in scored.collect()) == [(0.1, 0.1), (0.2, 0.7), (0.3, 0.3), (0.4, 0.7), (0.5, 0.7)]
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
