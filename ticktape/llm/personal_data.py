"""Personal data in texts: fixed patterns, and identifiers that stand where known ones stand.

Mail and network addresses, card and phone numbers have a form of their own.
They are the seeds for finding others: the two words before a seed are a
lexical pattern (``my id``), and a pattern that personal data follows nearly
every time it occurs vouches for whatever other word stands in that place.
Patterns and words score each other over a few rounds, so that identifiers
found by one good pattern support the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktape.llm import bloom
from ticktape.llm.common import documents, id_share, let, lower_ascii, stored, words

_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive and anchored forms, so that long runs of characters take linear time. A match starts where a run
#: starts or where the last match ended.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Kind of the spans that context finds.
IDENTIFIER = "identifier"
_WS = r"[\x20\x09-\x0D]"
_NO_WS = r"[^\x20\x09-\x0D]"

#: One text in so many is read first, to refute contexts that are too common.
_FIRST_READ = 32

_SPAN = "struct<kind:string,start:int,end:int,value:string,context:string>"


def _context(before: Column) -> Column:
    """The last two words of a text, in lower case; empty where there are not two."""
    last = F.regexp_extract(F.reverse(before), f"^{_WS}*({_NO_WS}+{_WS}+{_NO_WS}+)", 1)
    return F.regexp_replace(lower_ascii(F.reverse(last)), f"{_WS}+", " ")


def _luhn(number: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    doubled = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return _luhn(value)
    if kind == "phone":
        return F.length(F.regexp_replace(value, "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: Column) -> Column:
    """All matches with their place in code points and the words before them."""
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("m"), F.split(text, pattern, -1).alias("gaps"))

    def place(x: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["value"])
            span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                            _context(pair["gap"]).alias("context"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(x["m"], F.slice(x["gaps"], F.lit(1), F.size(x["m"])), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
        return F.aggregate(pairs, start, step, lambda s: s["spans"])

    return F.when(F.rlike(text, pattern), let(found, place)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def fixed_spans(text: Column) -> Column:
    """Spans of all fixed patterns, by kind as listed, then by place."""

    def valid_spans(kind: str) -> Column:
        return F.filter(_spans(text, kind, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))

    return F.concat(*map(valid_spans, PATTERNS))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _occurring(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """doc_id and the contexts of its text, each as often as a word follows it, that may be among ``contexts``."""
    pairs = let(words(lower_ascii(F.col("text"))), lambda w: F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1))))
    return (docs.where("text IS NOT NULL").select("doc_id", "text", bloom.packed(contexts, "context").alias("listed"))
            .select("doc_id", F.filter(pairs, lambda c: bloom.in_packed(F.col("listed"), c)).alias("contexts"))
            .where(F.size("contexts") > 0))


def _counted(places: DataFrame) -> DataFrame:
    """How often each context occurs, counted before any join, so that only one row per context takes part in it."""
    return places.select(F.explode("contexts").alias("context")).groupBy("context").agg(F.count("*").alias("all"))


def _after(text: Column, context: Column) -> Column:
    """Spans of the words that follow a context."""
    quoted = F.transform(F.split(context, " "), lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(f"(?i)(?<!{_NO_WS})"), F.array_join(quoted, f"{_WS}+"), F.lit(f"{_WS}+{_NO_WS}+"))

    def word(span: Column) -> Column:
        value = F.regexp_extract(span["value"], f"{_NO_WS}+$", 0)
        return F.struct(span["kind"].alias("kind"), (span["end"] - F.length(value)).alias("start"), span["end"].alias("end"),
                        value.alias("value"), context.alias("context"))

    return F.transform(_spans(text, IDENTIFIER, pattern), word)


def _discovered(docs: DataFrame, seeds: DataFrame, min_seeds: int, min_share: float, trust: float, rounds: int) -> DataFrame:
    """doc_id, start and end of the words that only their context gives away."""
    edges = stored(seeds.where("context != ''").groupBy("context", "value").agg(F.count("*").alias("n")), "personal-edges")
    induced = stored(edges.groupBy("context").agg(F.count("*").alias("seeds"), F.sum("n").alias("known")).where(F.col("seeds") >= min_seeds), "personal-contexts")
    # What occurs too often in some texts can only be more common in all, so refuting it there first loses nothing.
    some = _counted(_occurring(docs.where(id_share(F.col("doc_id"), _FIRST_READ) == 0), induced))
    refuted = some.join(induced, "context").where(F.col("known") < min_share * F.col("all"))
    likely = stored(induced.join(refuted, "context", "left_anti"), "personal-candidates")
    places = stored(_occurring(docs, likely), "personal-places")
    patterns = stored(_counted(places).join(likely, "context").where(F.col("known") >= min_share * F.col("all")).select("context", "all"), "personal-patterns")

    of_doc = (places.select("doc_id", F.explode(F.array_distinct("contexts")).alias("context")).join(patterns, "context")
              .groupBy("doc_id").agg(F.collect_set("context").alias("contexts")))
    words_there = docs.select("doc_id", "text").join(of_doc, "doc_id").withColumn("seeds", fixed_spans(F.col("text"))).select(
        "doc_id", "seeds", F.explode(F.flatten(F.transform("contexts", lambda c: _after(F.col("text"), c)))).alias("s"))
    apart = ~F.exists("seeds", lambda x: (x["start"] < F.col("s.end")) & (x["end"] > F.col("s.start")))
    found = stored(words_there.where(apart).select("doc_id", "s.*"), "personal-words")

    others = found.groupBy("context", "value").agg(F.count("*").alias("n"), F.lit(0.0).alias("seed"))
    graph = stored(edges.withColumn("seed", F.lit(1.0)).unionByName(others).join(patterns, "context"), "personal-graph")
    confidence = F.least(F.sum(F.col("n") * F.col("score")) / F.max("all"), F.lit(1.0)).alias("trust")
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        contexts = scored.groupBy("context").agg(confidence)
        values = (graph.join(contexts, "context").groupBy("value")
                  .agg((1 - F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999)))))).alias("support")))
        scored = stored(graph.join(values, "value").withColumn("score", F.greatest("seed", "support")).drop("support"), "personal-scores")
    trusted = scored.groupBy("context").agg(confidence).where(F.col("trust") >= trust)
    return found.join(trusted, "context").select("doc_id", "start", "end")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, min_seeds: int = 5, min_share: float = 0.1, trust: float = 0.8, rounds: int = 2) -> DataFrame:
    """One row per document: doc_id, counts and digest of the fixed patterns' spans, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, by kind as in
    ``PATTERNS``, then the words that only their context gives away. NULL counts
    as an empty text. A context is a pattern when at least ``min_seeds``
    different seeds follow it, in at least ``min_share`` of the places where it
    occurs; it is trusted when the scores of all that follows it reach ``trust``
    on average.
    """
    text = F.coalesce("text", F.lit(""))
    base = stored(docs.select("doc_id", fixed_spans(text).alias("spans")), "personal-spans")
    seeds = base.select(F.explode("spans").alias("s")).select("s.*")
    unseen = (_discovered(docs, seeds, min_seeds, min_share, trust, rounds)
              .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("places")))
    more = F.transform("places", lambda p: F.concat_ws(":", F.lit(IDENTIFIER), p["start"].cast("string"), p["end"].cast("string")))
    return base.join(unseen, "doc_id", "left").select(
        "doc_id", *map(_count, PATTERNS), F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        F.concat_ws(",", F.when(F.size("spans") > 0, _listed(F.col("spans"))), F.array_join(more, ",")).alias("spans"))


def find_personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_personal_data(documents(spark, tables_dir))
