"""Find benchmark questions in documents, also when their numbers or names were changed.

Texts become templates: a typed placeholder stands for every number, name and
unit. Windows of eight template words are hashed and joined with those of the
benchmark. A question copied with other values then still matches. To tell such
a copy from text that only looks alike, the values are compared: along one copy,
each value of the question must stand for one value of the document, that which most
windows show. Changed windows with another one are left out, and so are those with hardly
a word besides placeholders, such as lists of prices. Literal ones always count.

Every word that begins with a capital may be a name, also at the start of a sentence.
Capitals can't tell names in a text that is all in capitals or has none. So all
texts are also compared in lower case, with placeholders for numbers and units only.

Everything runs as DataFrame expressions. A text is split once, and its values are only
looked at where a window has matched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read, staged
from tallyho.operators.common import broadcast_bounded

WINDOW_WORDS = 8
# Changed windows count if they hold at least so many words that are no placeholders.
LEAST_LITERAL = 3
# Shorter items are searched by their whole text, word for word. With fewer words than this, it must be all of the document.
LEAST_ITEM_WORDS = 4
LEAST_SHARE = 0.3
# Up to so many benchmark windows, about 60 MB, are sent to every executor.
BROADCAST_WINDOWS = 2_000_000
# Up to so many ids of matching documents, about 40 MB, are too.
BROADCAST_DOCUMENTS = 2_000_000
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "hours", "days", "miles", "feet", "inches",
         "pounds", "dollars", "euros", "percent", "degrees")


def _words(text: Column) -> Column:
    """The words of a text without punctuation; a number keeps its digits on both sides of a point or comma."""
    whole = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "")
    return F.filter(F.split(F.regexp_replace(whole, r"[^\p{L}\p{M}\p{N}]+", " "), " "), lambda w: w != "")


def _is_number(word: Column) -> Column:
    return F.substring(word, 1, 1).between("0", "9")


def _is_name(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    return first != F.lower(first)


def _window(at: Column) -> Column:
    return F.slice("words", at + 1, WINDOW_WORDS)


def _values(window: Column, names: Column) -> Column:
    """What the placeholders of a window's words stand for, null for other words and altogether in literal windows."""
    return F.when(names.isNotNull(), F.transform(window, lambda w: F.when(_is_number(w) | (names & _is_name(w)), F.lower(w))))


def _windows(texts: DataFrame, lengths: list[int], *keep: str) -> DataFrame:
    """(id, at, names, hash): every window of (id, text); ``keep`` may name the text's ``words``.

    ``names`` tells windows with placeholders for names from those in lower case; it is null
    for literal windows, which have the ``lengths`` of short items.
    """
    unit = lambda w, i: w.isin(*UNITS) & (i > 0) & _is_number(F.get("words", i - 1))
    plain = lambda w, i: F.xxhash64(F.when(_is_number(w), "0").when(unit(w, i), "%").otherwise(F.lower(w)))
    named = lambda w, i: F.when(_is_name(w), F.lit(0).cast("long")).otherwise(F.get("plain", i))

    def windows(name: str, names: bool | None, length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size("words") - length), lambda i: F.struct(
            i.alias("at"), F.lit(names).cast("boolean").alias("names"), F.xxhash64(F.slice(name, i + 1, length)).alias("hash")))

    # The tests for short texts stand inside the lists: as filters, they would be pushed below and split every text twice.
    lists = [F.when(F.size("words") >= WINDOW_WORDS, windows(name, names, WINDOW_WORDS)) for name, names in (("plain", False), ("named", True))]
    for length in lengths:
        fits = F.size("words") >= length if length >= LEAST_ITEM_WORDS else F.size("words") == length
        lists.append(F.when(fits, windows("literal", None, length)))
    split = (texts.select("id", _words(F.col("text")).alias("words")).withColumn("plain", F.transform("words", plain))
             .withColumn("named", F.transform("words", named)))
    if lengths:
        split = split.withColumn("literal", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    return (split.select("id", *keep, F.explode(F.array(*lists)).alias("list"))
            .select("id", *keep, F.explode("list").alias("w")).select("id", *keep, "w.*"))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a good part of.

    Returns (``doc_id``, ``item_id``, ``share``, ``changed``): the share of the
    item's windows found in the document, at least 0.3, and whether values were
    changed there.

    Null and empty texts match nothing. Items of fewer than eight words must be found whole
    and unchanged; those of fewer than four, as the whole document. Repeated documents or items give their
    pair once. Other columns are ignored, and empty tables give no pairs.
    """
    questions = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text"))
    whole = F.xxhash64(F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    short = (questions.select("id", _words(F.col("text")).alias("words")).where(F.size("words").between(1, WINDOW_WORDS - 1))
             .select("id", "words", F.lit(0).alias("at"), F.lit(None).cast("boolean").alias("names"), whole.alias("hash")))
    lengths = sorted(row["size"] for row in short.select(F.size("words").alias("size")).distinct().collect())  # seven at most
    items = staged(_windows(questions, [], "words").unionByName(short)
                   .select(F.col("id").alias("item"), "names", F.col("at").alias("item_at"), "hash",
                           _values(_window(F.col("at")), F.col("names")).alias("item_values")).distinct(), "benchmark-windows")
    if items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        side = F.broadcast(items)
    else:
        side = items
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    hits = staged(_windows(texts, lengths).select("id", "at", F.col("names").alias("_names"), "hash").join(side, "hash")
                  .where(F.col("names").eqNullSafe(F.col("_names"))).select("id", "at", "item", "names", "item_at", "item_values").distinct(), "window-hits")
    # The words of matching windows come from a second look at the documents that have any.
    shown = F.transform("places", lambda at: F.struct(at.alias("at"), _window(at).alias("window")))
    # Their ids are sent to the texts, so that only matching texts are shuffled.
    found = broadcast_bounded(staged(hits.select("id").distinct(), "matching-documents"), BROADCAST_DOCUMENTS)
    windows = (texts.join(found, "id", "left_semi").join(hits.groupBy("id").agg(F.collect_set("at").alias("places")), "id").select("id", "places", _words(F.col("text")).alias("words"))
               .select("id", F.explode(shown).alias("w")).select("id", "w.*").dropDuplicates(["id", "at"]))
    matches = hits.join(windows, ["id", "at"]).select(
        "id", "item", "names", "item_at", "item_values", (F.col("at") - F.col("item_at")).alias("copy"), _values(F.col("window"), F.col("names")).alias("values"))

    both = F.arrays_zip(F.col("item_values").alias("theirs"), F.col("values").alias("ours"))
    paired = F.explode_outer(F.filter(both, lambda p: p["theirs"].isNotNull()))
    changed = F.coalesce(F.exists(both, lambda p: p["theirs"] != p["ours"]), F.lit(False))
    literal = F.size(F.filter("item_values", lambda v: v.isNull()))
    matches = matches.withColumn("changed", changed).where(~F.col("changed") | (literal >= LEAST_LITERAL))
    copy = ["id", "item", "names", "copy"]
    each = matches.select(*copy, "item_at", "changed", paired.alias("value"))
    votes = F.count("*").over(Window.partitionBy(*copy, "value.theirs", "value.ours"))
    usual = F.max(F.struct("votes", "value.ours")).over(Window.partitionBy(*copy, "value.theirs"))["ours"]
    fitting = (each.withColumn("votes", votes).withColumn("fits", usual.eqNullSafe(F.col("value.ours")))
             .groupBy(*copy, "item_at", "changed").agg(F.min("fits").alias("fits")).where("fits or not changed"))
    sizes = items.where("not coalesce(names, false)").groupBy("item").agg(F.count_distinct("item_at").alias("windows"))
    return (fitting.groupBy("id", "item").agg(F.count_distinct("item_at").alias("matched"), F.max("changed").alias("changed"))
            .join(sizes, "item").withColumn("share", F.col("matched") / F.col("windows")).where(F.col("share") >= LEAST_SHARE)
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "share", "changed"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with those items."""
    return find_contamination(read(spark, base_dir, "documents", "doc_id", "text"), read(spark, base_dir, "benchmark", "item_id", "text"))
