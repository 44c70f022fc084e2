"""Benchmark items planted in made-up documents."""

from aislekit.llm.contamination import contaminated

ITEM = "A train leaves the old station with 12 waggons and meets Anna after 30 minutes, then Anna counts 12 waggons again before it goes home"
PROSE = "the quiet river runs under seven bridges while nobody on the shore is looking at the slow grey boats"


def found(spark, docs, items=((1, ITEM), (2, "too short"), (None, PROSE), (3, None))):
    docs = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, item_id long")
    return {(r.doc_id, r.item_id): r for r in contaminated(docs, spark.createDataFrame(list(items), "item_id long, text string")).collect()}


def test_verbatim_changed_and_contradicting_values(spark):
    other = ITEM.replace("12", "7").replace("Anna", "Boris").replace("30 minutes", "2 hours")
    torn = ITEM.replace("counts 12", "counts 9")
    docs = [(1, f"{PROSE}. {ITEM}. {PROSE}"), (2, f"{PROSE}. {other}"), (3, f"{torn}. {PROSE}"), (4, PROSE), (5, None), (6, ""), (7, "too short"), (8, ITEM.upper())]
    got = found(spark, docs)
    assert {k: r.changed for k, r in got.items()} == {(1, 1): False, (2, 1): True, (7, 2): False, (8, 1): False}
    assert got[1, 1].cover == got[7, 2].cover == got[8, 1].cover == 1.0


def test_copies_in_other_case_and_layout_and_short_items(spark):
    items = [(1, ITEM), (2, "How many days are in 3 weeks?"), (3, "What is 5 plus 3?"), (4, "小明有5个苹果"), (5, "42")]
    docs = [(1, ITEM.lower()), (2, ITEM.replace(" Anna", "\nAnna")), (3, f"{PROSE} HOW many days are in 3 weeks"), (4, "how many days are in 9 weeks")]
    docs += [(5, "what is 5 plus 3"), (6, "what is 7 plus 9"), (7, "昨天小明有5个苹果和梨")]
    got = found(spark, docs, items)
    assert {k: r.changed for k, r in got.items()} == {(1, 1): False, (2, 1): False, (3, 2): False, (4, 2): True, (5, 3): False, (7, 4): False}


def test_values_are_compared_only_where_windows_were_found(spark):
    item = "The cook puts 5 kg of fresh red apples into the large pot and then adds 3 kg of brown sugar before the lid is closed"
    start = item.split(" and then")[0]
    docs = [
        (1, item.replace("adds 3", "adds about 3")),
        (2, f"{start} while Carla sells 5 boxes, 8 bags and 5 tins to Emil for 9 dollars and leaves at 5 in the evening"),
        (3, f"{item}. {PROSE}. {item.replace('5 kg', '6 kg')}"),
        (4, item.replace("5 kg", "4 lbs")),
    ]
    got = found(spark, docs, [(1, item)])
    assert {k: r.changed for k, r in got.items()} == {(1, 1): False, (2, 1): False, (3, 1): False}


def test_repeated_rows_long_texts_and_empty_tables(spark):
    got = found(spark, [(1, f"{PROSE} " * 3000 + ITEM), (1, f"{PROSE} " * 3000 + ITEM), (None, ITEM)])
    assert (1, 1) in got and len(got) <= 2
    assert found(spark, []) == {}
    assert found(spark, [(1, ITEM)], [(None, None)]) == {}


def test_items_of_a_few_words_mark_no_longer_text(spark):
    items = ((1, "Yes."), (2, None), (3, "What colour is the sky?"))
    docs = [(1, "He said yes and then went home"), (2, "Asked: what colour is the sky?"), (3, "YES"), (4, "yes yes")]
    assert set(found(spark, docs, items)) == {(2, 3), (3, 1)}
