import pytest
from pyspark.sql import functions as F

from waveplan.llm.decontamination import _consistent, contaminated

QUESTION = ("A farmer named Alice drives 12 km to the market, sells 30 baskets of apples to Bob for 4 dollars each and then "
            "drives 12 km back; how much does she earn for every km driven that day?")
CHANGED = (QUESTION.replace("Alice", "Carol").replace("Bob", "Dan").replace("12 km", "17 miles").replace("km", "miles")
           .replace("30", "45").replace("4 dollars", "9 euros"))


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, QUESTION), (2, None), (3, ""), (4, "1 2 3"), (5, QUESTION + " Show your work.")],
                                 "item_id long, text string")


def test_copies_and_changed_values_are_found(documents, prose, benchmark):
    pairs = [(1, prose(100, 1) + " " + QUESTION + " " + prose(100, 2)), (2, prose(40, 3) + " " + CHANGED),
             (3, prose(3000, 4)), (4, None), (5, ""), (6, "1 2 3"), (7, QUESTION), (7, QUESTION), (None, QUESTION),
             (8, " ".join(reversed(QUESTION.split())))]
    found = contaminated(documents(pairs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d in (1, 2, 7) for i in (1, 5)} | {(6, 4)}


def test_case_does_not_matter(documents, prose, benchmark):
    pairs = [(1, prose(50, 1) + " " + QUESTION.upper() + " " + prose(50, 2)), (2, prose(50, 3) + " " + QUESTION.lower()),
             (3, QUESTION.upper().replace("12", "17")), (4, prose(300, 4).upper())]
    found = contaminated(documents(pairs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d in (1, 2, 3) for i in (1, 5)}


def test_short_questions_inside_longer_texts(spark, documents, prose):
    short = spark.createDataFrame([(1, "Which river runs through the old town?"), (2, "Who wrote this?"), (3, QUESTION)],
                                  "item_id long, text string")
    pairs = [(1, prose(50, 1) + " which river runs through the old town " + prose(50, 2)), (2, prose(90, 3)),
             (3, prose(50, 4) + " Who wrote this? " + QUESTION), (4, "Who wrote this?"), (5, "Who wrote")]
    found = contaminated(documents(pairs), short).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (3, 2), (3, 3), (4, 2)}


def test_questions_of_numbers_and_names(spark, documents, prose):
    series, title = "2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37, 41, 43, 47", "The Old Man Who Sold Red Boats To Young Ann And Her Three Sons"
    questions = spark.createDataFrame([(1, series), (2, title), (3, "7 kg + 5 kg")], "item_id long, text string")
    pairs = [(1, f"{prose(50, 1)} {series} {prose(50, 2)}"), (2, f"{prose(50, 3)} {title}."), (3, "so 7 kg + 5 kg is"),
             (4, " ".join(map(str, range(100, 200)))), (5, "so 8 kg + 6 kg is"), (6, prose(90, 4).title())]
    found = contaminated(documents(pairs), questions).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2), (3, 3)}


def test_values_must_match_up_one_to_one(documents):
    def consistent(question, document):
        return _consistent(*(F.array(*map(F.lit, words)) for words in (question, document)))

    rows = documents([(1, "")]).select(consistent(("Ann", "met", "Bob"), ("Eve", "met", "Eve")),
                                       consistent(("Ann", "met", "Ann"), ("Eve", "met", "Tom")),
                                       consistent(("Ann", "met", "Ann"), ("Eve", "met", "Eve")))
    assert tuple(rows.first()) == (False, False, True)


def test_empty_tables(documents, benchmark):
    assert contaminated(documents([]), benchmark).count() == 0
    assert contaminated(documents([(1, QUESTION)]), benchmark.limit(0)).count() == 0
