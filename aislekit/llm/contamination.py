"""Benchmark items inside documents, also with other numbers and names.

Documents meet benchmark items over hashed windows of words, in two readings:
the plain lower-cased words, which find copies in any case and layout, and a
template in which numbers, names and units are typed placeholders, which finds
a question asked again with other values. There the values must be consistent:
what was one value in the item is one value in the copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.storage import written
from aislekit.operators.joins import join_small

WINDOW = 8  # words
LEAST_WORDS = 4  # that tell an item inside a longer text; besides placeholders, for the template of an item shorter than a window

# Scripts written without spaces: each character is a word.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
# A capitalised word inside a sentence; a unit right after a number; a number.
NAME = r"\p{Lu}(?<=[\p{Ll},]\s.)\p{Ll}+"
UNIT = r"(\p{Nd}\s?)((?i:[kmc]?m|km/h|m?g|kg|t|m?l|lbs?|oz|ft|in|mi|miles?|met(?:er|re)s?|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent)(?![\p{L}\p{Nd}]))"
NUMBER = r"\p{Nd}+(?:[.,]\p{Nd}+)*"
MARKED = {UNSPACED: " $0 ", NAME: "\ue001$0", UNIT: "$1\ue002$2", NUMBER: "\ue003$0"}
WORD = rf"\ue003{NUMBER}|\ue002km/h|[\ue001\ue002]?\p{{L}}+"


def marked_words(text: Column) -> Column:
    """The text's lower-cased words; a value has its placeholder before it."""
    for pattern, marked in MARKED.items():
        text = F.regexp_replace(text, pattern, marked)
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _is_value(word: Column) -> Column:
    return (word >= "\ue001") & (word < "\ue004")


def _plain(word: Column) -> Column:
    return F.when(_is_value(word), F.substring(word, 2, 1 << 30)).otherwise(word)


def _template(word: Column) -> Column:
    return F.when(_is_value(word), F.substring(word, 1, 1)).otherwise(word)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used:
    as the only element of an array it becomes a lambda's variable."""
    return F.transform(F.array(value), use)[0]


def _joined(hashes: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words, from those of the words. The last
    ``size - 1`` elements stand for no whole run."""
    pair = lambda a, b: F.xxhash64(a, b)
    if size == 1:
        return hashes
    if size % 2:
        return F.zip_with(_joined(hashes, size - 1), F.slice(hashes, size, F.size(hashes)), pair)
    return _once(_joined(hashes, size // 2), lambda h: F.zip_with(h, F.slice(h, 1 + size // 2, F.size(h)), pair))


def _windows(reading: Callable[[Column], Column], size: int) -> Column:
    """Hashes of all windows of ``size`` words, in one reading of ``words``."""
    hashes = F.transform("words", lambda w: F.xxhash64(reading(w)))
    return F.slice(_once(hashes, lambda h: _joined(h, size)), 1, F.greatest(F.size("words") - (size - 1), F.lit(0)))


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id, size, n_windows, item_place, window``: an item shorter than
    ``WINDOW`` has one window of its own length."""
    size = F.least(F.size("words"), F.lit(WINDOW))
    rows = items.where(F.size("words") > 0).withColumn("size", size).withColumn("n_windows", F.size("words") - size + 1)
    by_size = lambda reading: F.coalesce(*[F.when(F.col("size") == k, _windows(reading, k)) for k in range(1, WINDOW + 1)])
    telling = (F.col("size") == WINDOW) | (F.size(F.filter("words", lambda w: ~_is_value(w))) >= LEAST_WORDS)
    rows = rows.select("item_id", "size", "n_windows", F.explode(F.array(by_size(_plain), F.when(telling, by_size(_template)))).alias("windows"))
    return rows.select("item_id", "size", "n_windows", F.posexplode("windows").alias("item_place", "window")).distinct()


def _document_windows(docs: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """``doc_id, place, window`` for windows of these sizes. A plain window
    that equals its template is given once. A window of fewer than
    ``LEAST_WORDS`` words must be all that the document holds."""
    def readings(size: int) -> Column:
        new = lambda templates: F.zip_with(templates, _windows(_plain, size), lambda t, p: F.when(t != p, p))
        both = _once(_windows(_template, size), lambda templates: F.array(templates, new(templates)))
        return both if size >= LEAST_WORDS else F.when(F.size("words") == size, both).otherwise(F.array().cast("array<array<bigint>>"))

    rows = docs.select("doc_id", marked_words(F.col("text")).alias("words"))
    rows = rows.select("doc_id", F.explode(F.concat(*map(readings, sizes))).alias("windows"))
    return rows.select("doc_id", F.posexplode("windows").alias("place", "window")).where("window is not null")


def _consistent(found: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The findings without runs whose values contradict each other, each run
    with whether any of its values differs from the item's. Only values inside
    windows that were found are compared."""
    texts = join_small(docs, found.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("words", marked_words(F.col("text")))
    rows = join_small(texts.drop("text").join(found, "doc_id"), items.withColumnRenamed("words", "item_words"), "item_id")
    value_places = F.filter(F.transform("item_words", lambda w, i: F.when(_is_value(w), i)), lambda i: i.isNotNull())
    rows = rows.withColumn("value_places", value_places)

    def pairs(run: Column) -> Column:
        inside = F.filter("value_places", lambda i: F.exists(run["places"], lambda p: (p <= i) & (i < p + F.col("size"))))
        value = lambda words, i: _plain(F.get(words, i))
        return F.array_distinct(F.transform(inside, lambda i: F.struct(value("item_words", i).alias("old"), value("words", i + run["shift"]).alias("new"))))

    def checked(run: Column, pairs: Column) -> Column:
        one_each = F.size(pairs) == F.size(F.array_distinct(F.transform(pairs, lambda p: p["old"])))
        return F.struct(run["places"].alias("places"), one_each.alias("one_each"), F.exists(pairs, lambda p: p["old"] != p["new"]).alias("changed"))

    runs = F.transform("runs", lambda run: _once(pairs(run), lambda p: checked(run, p)))
    return rows.select("doc_id", "item_id", "n_windows", runs.alias("runs")).withColumn("runs", F.filter("runs", lambda r: r["one_each"]))


def _places(runs: Column) -> Column:
    """How many of the item's windows the runs hold."""
    return F.size(F.array_distinct(F.flatten(F.transform(runs, lambda r: r["places"]))))


def contaminated(docs: DataFrame, benchmark: DataFrame, least_cover: float = 0.3) -> DataFrame:
    """``doc_id, item_id, cover, changed`` for every document that holds a
    benchmark item, verbatim or with other values.

    ``cover`` is the share of the item's windows found, ``least_cover`` or
    more; ``changed`` tells whether some were found only with other values.
    Clean documents have no row. Null and empty texts hold nothing. An item of
    fewer than ``LEAST_WORDS`` words must be the whole document. An item
    shorter than a window must be there whole, and word for word if it has
    fewer than ``LEAST_WORDS`` words besides its values. Rows that repeat an
    id are one document. Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("item_id is not null").dropDuplicates(["item_id"])
    items = items.select("item_id", marked_words(F.col("text")).alias("words"))
    wanted = written(_item_windows(items), "benchmark-windows")
    sizes = sorted({WINDOW} | {r["size"] for r in wanted.select("size").distinct().collect()})

    hits = join_small(_document_windows(docs, sizes), wanted, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    pair = ["doc_id", "item_id", "size", "n_windows"]
    runs = hits.groupBy(*pair, "shift").agg(F.collect_set("item_place").alias("places"))
    found = runs.groupBy(*pair).agg(F.collect_list(F.struct("shift", "places")).alias("runs"))
    found = written(found.where(_places(F.col("runs")) >= least_cover * F.col("n_windows")), "benchmark-hits")

    cover = (_places(F.col("runs")) / F.col("n_windows")).alias("cover")
    changed = (_places(F.filter("runs", lambda r: ~r["changed"])) < _places(F.col("runs"))).alias("changed")
    rows = _consistent(found, docs, items).select("doc_id", "item_id", cover, changed)
    return rows.where(F.col("cover") >= least_cover).dropDuplicates(["doc_id", "item_id"])
