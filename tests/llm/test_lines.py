import random

from pyspark.sql import functions as F

from wxflow.llm import lines

LINE = "the quick brown fox jumps over the lazy dog near the river"


def test_edit_distance_equals_the_plain_one(spark):
    random.seed(1)
    pairs = []
    for _ in range(800):
        one = [random.choice("abcé") for _ in range(random.randint(4, 40))]
        two = list(one)
        for _ in range(random.randint(0, 4)):
            at = random.randrange(len(two))
            two[at : at + random.randint(0, 1)] = random.choice(["", "a", "é"])
        pairs.append(("".join(one), "".join(two)))
    rows = spark.createDataFrame(pairs, "a string, b string").where("length(b) > 3")
    for most in (1, 2, 3):
        got = lines.edit_distance(F.col("a"), F.col("b"), most)
        assert rows.where(got != F.least(F.levenshtein("a", "b"), F.lit(most + 1))).count() == 0
    # A pair within the edits always shares a key, and its letters are close.
    short, long = (F.when((F.length("a") <= F.length("b")) == x, F.col("a")).otherwise(F.col("b")) for x in (True, False))
    near = rows.where(F.levenshtein("a", "b") <= lines.EDITS)
    assert near.count() > 100
    assert near.where(~F.arrays_overlap(lines.index_keys(short), lines.probe_keys(long))).count() == 0


def test_later_copies_and_near_copies_go(make_docs):
    rows = [
        (1, f"{LINE}\nfirst"),
        (2, f"{LINE}\nsecond\n{LINE}."),
        (3, f"short\nshort\n{LINE.replace('quick', 'quack')}\nand a line that nobody else has written yet"),
        (4, LINE.replace("quick", "slow")),
        (5, None),
        (6, ""),
    ]
    docs = make_docs(rows)
    kept = lines.drop_repeated_lines(docs, removed="gone")
    assert kept.columns == [*docs.columns, "gone"]
    assert {r.doc_id: (r.text, r.gone) for r in kept.collect()} == {
        1: (f"{LINE}\nfirst", 0),
        2: ("second", 2),
        3: ("short\nand a line that nobody else has written yet", 2),
        4: (LINE.replace("quick", "slow"), 0),
        5: (None, 0),
        6: ("", 0),
    }


def test_short_lines_go_only_as_exact_repeats(make_docs):
    docs = make_docs([(1, "Menu\n\nHome\n \nMenu"), (2, "Menu\n\nmenu\n \nHome."), (3, "Home")])
    kept = lines.drop_repeated_lines(docs, removed="gone")
    assert {r.doc_id: (r.text, r.gone) for r in kept.collect()} == {
        1: ("Menu\n\nHome\n ", 1),
        2: ("\nmenu\n \nHome.", 1),
        3: ("", 1),
    }


def test_odd_rows_all_stay(make_docs, odd_rows):
    assert lines.drop_repeated_lines(make_docs(odd_rows)).count() == len(odd_rows)
    assert lines.drop_repeated_lines(make_docs([])).count() == 0


def test_many_variants_of_one_line_equal_a_comparison_of_all_pairs(spark, make_docs):
    random.seed(2)
    words = LINE.split()
    texts = []
    for _ in range(120):
        own = list(words)
        for at in random.sample(range(len(own)), random.randint(1, 2)):
            own[at] = random.choice(["x", own[at] + "s", own[at][1:], "elsewhere"])
        texts.append(" ".join(own))
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, line string")
    earlier, later = rows.toDF("id_a", "a"), rows.toDF("id_b", "b")
    near = earlier.join(later, F.col("id_a") < F.col("id_b")).where(F.levenshtein("a", "b") <= lines.EDITS)
    expected = {r.id_b for r in near.select("id_b").distinct().collect()}
    assert 0 < len(expected) < len(texts)
    got = lines.drop_repeated_lines(make_docs(list(enumerate(texts))), removed="gone").where("gone > 0")
    assert {r.doc_id for r in got.collect()} == expected
