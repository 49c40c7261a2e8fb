"""Find credentials in texts, and tell live ones from widely copied examples.

Three patterns find candidates: assignments such as ``password=...``, access key
ids, and long hexadecimal strings. Documentation examples are copied from one
repository to the next, while a live credential stays with its owner. So the
candidates' values are counted over the whole corpus by distinct owner and
document. Values that belong to few owners are then also searched where they
stand alone, without the words that gave them away elsewhere.

Everything runs as DataFrame expressions. Values leave the text only as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read, staged

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The kinds in the order in which spans at the same place are listed.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "alone": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+",
    # Values of several parts, such as web tokens. An equals sign may belong to the value or stand before it.
    "dotted": r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{12,}+",
    "joined": r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{12,}+",
}
ORDER = {kind: i for i, kind in enumerate(PATTERNS)}
# What may stand at either end of a value without being part of it.
ENDS = ".="
LEAST_ASSIGNED = 6
LEAST_ALONE = 12
# A value seen with more owners than this is a copied example.
MOST_OWNERS = 2


def _matches(text: Column, kind: str) -> Column:
    """A kind's matches in one text, each with the characters between it and the match before."""
    pattern = F.lit(PATTERNS[kind])
    pieces = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    found = F.transform(pieces, lambda p: F.struct(
        F.lit(ORDER[kind]).alias("kind"), F.length(p["gap"]).alias("gap"), p["hit"].alias("hit")))
    return F.when(text.rlike(PATTERNS[kind]), found)


def _candidates(documents: DataFrame) -> DataFrame:
    """Every match in (id, owner, text), with its place in code points and the hash of its value."""
    texts = documents.where("text is not null")
    lists = texts.select("id", "owner", F.array(*[F.struct(_matches(F.col("text"), kind).alias("m")) for kind in PATTERNS]).alias("lists"))
    each = (lists.select("id", "owner", F.explode("lists").alias("list"))
            .select("id", "owner", F.posexplode("list.m").alias("at", "m")).select("id", "owner", "at", "m.*"))
    so_far = Window.partitionBy("id", "owner", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.coalesce(F.length("hit"), F.lit(0))
    placed = each.withColumn("end", F.sum(F.col("gap") + length).over(so_far)).where("hit is not null")
    base = F.col("kind") < ORDER["alone"]
    assigned = F.regexp_extract("hit", ASSIGNMENT, 2)
    # Runs are matched whole and judged afterwards, so that no text makes the search go back.
    after = F.length("hit") - F.length(F.rtrim("hit", F.lit(ENDS)))
    body = F.btrim("hit", F.lit(ENDS))
    likely = (F.length(body) >= LEAST_ALONE) & body.rlike("[0-9]") & ((F.col("kind") == ORDER["alone"]) | body.rlike("[.=]"))
    value = F.when(F.col("kind") == ORDER["assign"], F.rtrim(assigned, F.lit(ENDS))).otherwise(body)
    end = F.col("end") - F.when(base, 0).otherwise(after)
    start = F.when(base, F.col("end") - F.length("hit")).otherwise(end - F.length(body))
    return (placed.where(F.when(F.col("kind") == ORDER["assign"], F.length(assigned) >= LEAST_ASSIGNED).otherwise(base | likely))
            .select("id", "owner", F.least("kind", F.lit(ORDER["alone"])).alias("kind"), start.alias("start"), end.alias("end"),
                    F.sha2(value, 256).alias("value")))


def find_credentials(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     owner_column: str = "source") -> DataFrame:
    """One row per document with its credentials, in order of their places.

    ``spans`` is an array of (start, kind, end, owners, documents, live): places
    in code points with the end exclusive, how many owners and documents have
    the value, and whether few enough owners do for it to look live. Kind 3 marks
    a live value of another place that stands alone here.

    Null and empty texts have no spans; a null owner counts as one owner. Ids
    tell documents apart, so rows that repeat one share their spans. Other
    columns are ignored, and an empty table gives an empty result.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
                            F.col(text_column).alias("text"))
    found = staged(_candidates(rows), "credential-candidates")
    base = F.col("kind") < ORDER["alone"]
    owners = (found.where(base).groupBy("value", "owner").agg(F.count_distinct("id").alias("documents"))
              .groupBy("value").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
              .withColumn("live", F.col("owners") <= MOST_OWNERS))
    span = F.struct("start", "kind", "end", "owners", "documents", "live")
    per_document = (found.join(owners, "value").where(base | F.col("live"))
                    .groupBy("id").agg(F.array_sort(F.collect_set(span)).alias("all")))
    named = F.filter("all", lambda s: s["kind"] < ORDER["alone"])
    alone = F.filter("all", lambda s: (s["kind"] == ORDER["alone"]) & ~F.exists(
        named, lambda other: (other["start"] < s["end"]) & (s["start"] < other["end"])))
    # Of values within each other, the longest counts.
    longest = F.filter("alone", lambda s: ~F.exists("alone", lambda other: (
        other["start"] <= s["start"]) & (s["end"] <= other["end"]) & (other["end"] - other["start"] > s["end"] - s["start"])))
    spans = (per_document.select("id", named.alias("named"), alone.alias("alone"))
             .select("id", F.array_sort(F.concat("named", longest)).alias("spans")))
    return (rows.select("id").join(spans, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")))


def mask_credentials(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     owner_column: str = "source") -> DataFrame:
    """``documents`` with every credential replaced by a note of what stood there.

    All columns and rows stay; texts without credentials are unchanged.
    """
    found = find_credentials(documents, id_column, text_column, owner_column).where(F.size("spans") > 0).dropDuplicates([id_column])
    places = found.select(F.col(id_column).alias("_of"), F.col("spans").alias("_spans"))
    text = F.col(text_column)
    # A span inside an earlier one is left out, so that the parts between the others can be joined.
    apart = F.aggregate(F.col("_spans"), F.slice("_spans", 1, 1), lambda kept, s: F.when(
        s["start"] >= F.element_at(kept, -1)["end"], F.concat(kept, F.array(s))).otherwise(kept))
    part = lambda s, i: F.concat(
        F.substring(text, F.when(i == 0, 1).otherwise(F.get("_apart", i - 1)["end"] + 1).cast("int"),
                    (s["start"] - F.when(i == 0, 0).otherwise(F.get("_apart", i - 1)["end"])).cast("int")),
        F.when(s["live"], "[credential]").otherwise("[example credential]"))
    rest = F.substring(text, (F.element_at("_apart", -1)["end"] + 1).cast("int"), F.length(text))
    masked = F.when(F.col("_apart").isNull(), text).otherwise(F.concat(F.array_join(F.transform("_apart", part), ""), rest))
    return (documents.join(places, F.col(id_column) == F.col("_of"), "left").withColumn("_apart", apart)
            .withColumn(text_column, masked).select(*documents.columns))


def credential_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many credentials it holds of each kind, and where."""
    found = find_credentials(read(spark, base_dir, "documents", "doc_id", "text", "source"))
    names = F.array(*map(F.lit, PATTERNS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == ORDER[kind])).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < ORDER["alone"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
