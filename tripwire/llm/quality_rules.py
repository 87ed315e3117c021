"""Quality rules: repetition inside a document and lines shared across a host.

A line that many different documents of one host carry is navigation, a notice
or another template, not content. Such lines are found by counting, per host,
the distinct documents of every normalised line. A document of which little is
left without them is rejected.

A line also recurs because whole documents were copied, which is the business of
deduplication: it keeps one of them. So exact copies count once. A document with
lines that only it has is no copy, and counts. One without any may be an edited
copy or a page made of templates alone. Copies keep the order of their lines, so
that the same line follows the same one in nearly all of them; in pages put
together from templates many different lines follow, and then they count too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.storage import saved
from tripwire.session import read_table

_SPACE = r" \t-\r"
WINDOW = 8
#: Lines are near copies if they begin or end with the same words, half of them or this many.
END_WORDS = 4
#: Documents with a smaller share of words in lines of their own are copies of others.
OWN_SHARE = 0.1
#: Documents without lines of their own count if they go on in at least this many ways, weighted by frequency.
ORDERS = 10


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SPACE}]+"), "")


def _repeated_words(words: Column) -> Column:
    """Words in ``WINDOW``-word windows that occur twice or more in the text.

    Most texts have no such window, which a set of hashes tells; only others sort
    their windows. Each repeated window then adds the words up to the next one.
    """
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0))),
                          lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(WINDOW))))
    return F.when(F.size(words) > WINDOW, _covered(windows)).otherwise(0)


def _covered(windows: Column) -> Column:
    # let(x, f) computes x once: a lambda over an array of one element.
    let = lambda x, f: F.transform(F.array(x), f)[0]

    def places(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: F.array_sort(F.transform(F.filter(
            r, lambda x, k: F.get(r, k - 1)["h"].eqNullSafe(x["h"]) | F.get(r, k + 1)["h"].eqNullSafe(x["h"])),
            lambda x: x["i"])))

    total = lambda at: F.aggregate(
        F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b)
    return let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(places(h), total)))


def _templates(lines: DataFrame, document_share: float, least_documents: int) -> DataFrame:
    """``(on_host, template)``: the lines that enough documents carry, copies of others left out."""
    limits = lines.groupBy(F.col("host").alias("whole_host")).agg(F.greatest(
        F.lit(float(least_documents)), document_share * F.count_distinct("digest")).alias("limit"))
    # Edits take a line from some copies of a group, so half the limit already makes it a shared one.
    shared = saved(lines.groupBy("host", "hash").agg(
        F.count_distinct("digest").alias("documents"), F.min("head").alias("head"), F.min("tail").alias("tail")).where(2 * F.col("documents") > least_documents)
        .join(limits, F.expr("host <=> whole_host")).where(2 * F.col("documents") > F.col("limit")).drop("whole_host"),
        "quality-shared-lines")
    candidates = shared.select(F.col("host").alias("on_host"), F.col("hash").alias("template"), "limit")
    marked = lines
    for part in ("hash", "head", "tail"):
        known = shared.select(F.col("host").alias(f"{part}_host"), F.col(part).alias(f"shared_{part}")).distinct()
        marked = marked.join(known, F.expr(f"host <=> {part}_host AND {part} = shared_{part}"), "left")
    own = F.when(F.coalesce("shared_hash", "shared_head", "shared_tail").isNull(), F.col("words")).otherwise(0)
    # The shared line with the smallest hash and how the next line begins: alike in edited copies.
    order = F.min(F.when(F.col("shared_hash").isNotNull(), F.struct("shared_hash", "after")))
    return (marked.groupBy("host", "digest")
            .agg(F.sum(own).alias("own"), F.sum("words").alias("words"), F.collect_set("shared_hash").alias("shared"),
                 F.xxhash64(order).alias("order"))
            .select("host", F.when(F.col("own") < OWN_SHARE * F.col("words"), F.col("order")).alias("order"),
                    F.explode("shared").alias("hash"))
            .groupBy("host", "hash", "order").agg(F.count("*").alias("n"))
            .groupBy("host", "hash").agg(
                F.sum(F.expr("IF(order IS NULL, n, 0)")).alias("carriers"),
                F.sum(F.expr("IF(order IS NULL, 0, n)")).alias("others"),
                F.sum(F.expr("IF(order IS NULL, 0D, double(n) * n)")).alias("squares"))
            .withColumn("carriers", F.expr(
                f"carriers + IF(double(others) * others >= {ORDERS} * squares, others, 0)"))
            .join(candidates, F.expr("host <=> on_host AND hash = template"))
            .where(F.col("carriers") > F.col("limit")).select("on_host", "template"))


def line_rules(docs: DataFrame, document_share: float = 0.05, least_documents: int = 5,
               least_words: int = 20, least_share: float = 0.3) -> DataFrame:
    """Statistics and a verdict for every row of ``docs(doc_id, text, source)``.

    ``base_failed``: fewer than ``least_words`` words, or over 30 per cent of the
    words lie in repeated windows. ``template_words``: words in lines of any
    length that more than ``document_share`` of the source's different documents
    carry, and more than ``least_documents``, edited copies of others left out.
    A share gives the same mix the same verdict at every size. ``kept``: not
    ``base_failed``, and at least ``least_share`` of the words remain without
    template lines. ``digest`` is a hash of the text.

    Lines are compared in lower case by their letters and digits. Words end at ASCII
    white space. A null text has no words and fails; a null source is a host of
    its own; repeated rows are judged alike, and a null doc_id like any other.
    An empty table gives an empty result, and other columns are ignored.
    """
    text = docs.select("doc_id", F.col("source").alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    split = text.withColumns({
        "words": _words(F.col("text")), "digest": F.xxhash64("text"),
        "lines": F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{_SPACE}]"))})

    def line(x: Column) -> Column:
        return F.struct(F.split(F.trim(F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", " ")), " ").alias("letters"),
                        F.size(_words(x)).alias("words"))

    def hashed(x: Column) -> Column:
        letters = x["letters"]
        n = F.greatest(F.lit(1), F.least(F.lit(END_WORDS), F.floor(F.size(letters) / 2).cast("int")))
        return F.struct(F.xxhash64(letters).alias("hash"), x["words"].alias("words"),
                        F.hash(F.slice(letters, 1, n)).alias("head"), F.hash(F.slice(letters, -n, n)).alias("tail"))

    facts = saved(split.select(
        "doc_id", "host", "digest",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform(F.transform("lines", line), hashed).alias("lines")),
        "quality-facts")

    followed = F.transform("lines", lambda x, i: F.struct(x.alias("line"), F.get("lines", i + 1)["head"].alias("after")))
    lines = (facts.select("doc_id", "host", "digest", F.posexplode(followed).alias("place", "at"))
             .select("doc_id", "host", "digest", "place", "at.line.*", "at.after"))
    templates = saved(_templates(lines, document_share, least_documents), "quality-templates")
    # A line that a document repeats is counted once, with the words of all its places.
    found = (lines.join(templates, F.expr("host <=> on_host AND hash = template"), "left_semi")
             .groupBy("doc_id", "digest", "place").agg(F.max("words").alias("words"))
             .groupBy("doc_id", "digest").agg(F.sum("words").alias("template_words"))
             .withColumnsRenamed({"doc_id": "found_id", "digest": "found_digest"}))
    judged = facts.join(found, F.expr("doc_id <=> found_id AND digest = found_digest"), "left").select(
        "doc_id", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        ((F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        F.coalesce("template_words", F.lit(0)).alias("template_words"))
    return judged.withColumn("kept", ~F.col("base_failed") & (
        F.col("n_words") - F.col("template_words") >= least_share * F.col("n_words")))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' statistics and verdict for all documents."""
    return line_rules(read_table(spark, tables_dir, "documents")).drop("digest")


def without_rejected(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    rejected = (line_rules(docs).where("NOT kept")
                .select(F.col("doc_id").alias("rejected_id"), F.col("digest").alias("rejected_text")).distinct())
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == rejected["rejected_text"]), "left_anti")
