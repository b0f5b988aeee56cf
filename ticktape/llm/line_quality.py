"""Quality rules of single documents and of lines repeated across documents.

Lines that many documents of one source carry (notices, menus, licences) are
boilerplate. A document that consists almost only of such lines is rejected,
and the others lose them.
Copies of one document also share their lines; they are told from boilerplate
by what stands beside the line: the same neighbour in most cases. A fixed menu
has that as well, but always the same repeated lines stand beside ever new text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm import bloom
from ticktape.llm.common import WORD, documents, let, stored, words


def _trigrams(w: Column) -> Column:
    """Hashes of all windows of three words."""
    return F.when(F.size(w) < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))


def _words_in_repeats(grams: Column) -> Column:
    """Number of words covered by windows that occur twice or more."""
    placed = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    covered = let(placed, lambda p: F.filter(p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])))
    starts = F.transform(covered, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))
    return F.size(F.array_distinct(F.flatten(starts)))


def n_repeat_words(w: Column) -> Column:
    """Words in three-word windows found twice or more in the text, the first occurrence included."""
    return let(_trigrams(w), lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(_words_in_repeats(g)))


def document_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the counts on which the single-document rules stand. A NULL text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    measured = let(F.struct(words(text).alias("w"), lines.alias("l")), lambda s: F.struct(
        F.size(s["w"]).cast("long").alias("n_words"),
        F.length(F.array_join(s["w"], "")).cast("long").alias("word_chars"),
        (F.size(s["l"]) - F.size(F.array_distinct(s["l"]))).cast("long").alias("n_dup_lines"),
        n_repeat_words(s["w"]).cast("long").alias("n_repeat_words")))
    return docs.select("doc_id", measured.alias("m"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols")) \
        .select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "m.n_dup_lines", "m.n_repeat_words")


def _line_key(line: Column) -> Column:
    """Key of a line within its source, whatever its case and blanks; NULL for a blank line."""
    clean = F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))
    return F.when(clean != "", F.xxhash64(F.coalesce("source", F.lit("")), clean))


def _document_lines(docs: DataFrame) -> DataFrame:
    """One row per document and distinct normalised line: its key within the source, a neighbour, its words, and a hash of all lines."""
    keyed = F.transform(F.split("text", "\n", -1), lambda x: F.struct(_line_key(x).alias("line"), F.regexp_count(x, F.lit(WORD)).alias("n")))
    hashes = F.filter(keyed, lambda x: x["line"].isNotNull())
    grouped = docs.where("text IS NOT NULL").select("doc_id", hashes.alias("all"))
    distinct = F.array_sort(F.array_distinct(F.transform("all", lambda x: x["line"])))
    placed = grouped.select("doc_id", "all", F.slice(distinct, 1, 2).alias("least"), F.xxhash64(distinct).alias("whole"))
    each = placed.select("doc_id", "least", "whole", F.explode("all").alias("x"))
    return each.select("doc_id", "whole", F.col("x.line").alias("line"), F.col("x.n").alias("n"), F.when(
        F.get("least", F.lit(0)) == F.col("x.line"), F.get("least", F.lit(1))).otherwise(F.get("least", F.lit(0))).alias("beside"))


def boilerplate_lines(lines: DataFrame, max_documents: int = 50) -> DataFrame:
    """Keys of the lines that more than ``max_documents`` different documents of a source carry.

    Documents in which the line has the same neighbour count as copies of one
    document; if they are most of its documents, the line is no boilerplate,
    unless most of them have exactly the same frequent lines and differ in
    the others, as pages with a fixed menu do.
    """
    beside = lines.groupBy("line", "beside").agg(F.count_distinct("doc_id").alias("n"))
    frequent = stored(beside.groupBy("line").agg(F.sum("n").alias("docs"), F.max("n").alias("copies")).where(F.col("docs") > max_documents),
                      "quality-frequent")
    held = (bloom.may_contain(lines, bloom.build(frequent, "line"), lines["line"]).join(frequent, "line", "left_semi")
            .groupBy("doc_id", "whole").agg(F.array_sort(F.collect_set("line")).alias("held")))
    fixed = (held.select("whole", F.xxhash64("held").alias("block"), F.explode("held").alias("line"))
             .groupBy("line", "block").agg(F.count_distinct("whole").alias("n")).groupBy("line").agg(F.max("n").alias("texts")))
    varied = (F.col("docs") - F.col("copies") + 1 > max_documents) & (2 * F.col("copies") <= F.col("docs"))
    return frequent.join(fixed, "line").where(varied | (F.col("texts") > max_documents) & (2 * F.col("texts") > F.col("docs"))).select("line")


def _judged(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, max_documents: int = 50,
            max_boilerplate: float = 0.8) -> DataFrame:
    """The columns of ``judge_documents``, and the keys of each document's boilerplate lines."""
    lines = stored(_document_lines(docs), "quality-lines")
    listed = boilerplate_lines(lines, max_documents)
    listed = stored(listed, "quality-boilerplate")
    hits = bloom.may_contain(lines, bloom.build(listed, "line"), lines["line"]).join(listed, "line", "left_semi")
    removed = hits.groupBy("doc_id").agg(F.sum("n").cast("long").alias("boilerplate_words"), F.collect_set("line").alias("boilerplate"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (document_measures(docs).join(removed, "doc_id", "left")
            .withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("boilerplate_words") <= max_boilerplate * F.col("n_words"))))


def judge_documents(docs: DataFrame, **limits) -> DataFrame:
    """doc_id, the measures, base_failed, boilerplate_words and kept, one row per document.

    base_failed: fewer than ``min_words`` (50) words, or more than
    ``max_repeat_percent`` (50) % of them in repeated three-word windows. Any
    other document is kept unless more than ``max_boilerplate`` (0.8) of its
    words stand in boilerplate lines, those of more than ``max_documents`` (50)
    documents. Documents without a source form one source.
    """
    return _judged(docs, **limits).drop("boilerplate")


def keep_good_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` without the documents that ``judge_documents`` rejects, and without the boilerplate lines of the others.

    A column ``n_chars`` follows the text.
    """
    changes = (_judged(docs, **limits).where("NOT kept OR boilerplate IS NOT NULL").groupBy("doc_id")
               .agg(F.struct(F.bool_and("kept").alias("kept"), F.first("boilerplate").alias("lines")).alias("_change")))
    lines = F.filter(F.split("text", "\n", -1), lambda x: ~F.coalesce(F.array_contains("_change.lines", _line_key(x)), F.lit(False)))
    changed = {"text": F.array_join(lines, "\n")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(changed["text"]).cast(docs.schema["n_chars"].dataType)
    return (docs.join(changes, "doc_id", "left").where("coalesce(_change.kept, true)")
            .select(*[F.when(F.col("_change.lines").isNotNull(), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else c for c in docs.columns]))


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_documents(documents(spark, tables_dir))
