"""Personal data in texts: patterns with checks, and words that give a person away by the company they keep.

The patterns find addresses and numbers.  Then the corpus tells which other words reveal one of these: a word
near the same address, and seldom elsewhere, discloses it.  One context alone proves nothing, for most rare words are ordinary
ones, so it counts only for words written like names.  How much is disclosed is the share of the address's information
content that the word carries, discounted where few different contexts show it:

    PMI(word, value) / IC(value) = 1 - log2(word's occurrences / those near the value) / log2(windows / value's occurrences)

Everything is built-in expressions, which skip texts without a digit or an at sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import written
from dimforge.sources.tables import read_table

# The look-behinds keep long runs from being tried at every character; \G lets a match follow another at once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
#: Spans that are gathered together.
RUN = 256
#: Characters read on either side of a value for its context.
CONTEXT_CHARS = 60
#: Discount for few contexts: a disclosure seen in n different contexts counts n / (n + DISCOUNT).
DISCOUNT = 0.25
#: Disclosure from which a word is replaced by a general one, and from which it is removed.
GENERALISE, REMOVE = 0.7, 0.9

WORD = r"\p{L}{3,}"
#: A word with a capital letter where no sentence begins, as names have.
NAME = r"(?<=[^.!?:\s]\s)\p{Lu}\p{L}{2,}"
#: Hashes that words are told apart by before they are moved.
FILTER_PLACES = 1 << 20
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.coalesce(c.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _passes(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def find_spans(text: Column, kind: str, pattern: Column) -> Column:
    """Leftmost matches of ``pattern`` that pass the checks of their kind, as (kind, start, end, value) in code points.

    The parts between matches and the matches alternate, so running lengths give the places.  Spans are gathered in runs,
    because adding to one long list copies it each time.
    """
    none = F.array().cast(SPAN)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        value = F.coalesce(part["value"], F.lit(""))
        end = start + F.char_length(value)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"))
        good = part["value"].isNotNull() & _passes(kind, value)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def add_run(state: Column, run: Column) -> Column:
        inner = F.aggregate(run, F.struct(state["at"].alias("at"), none.alias("found")), add)
        return _let(inner, lambda done: F.struct(done["at"].alias("at"), F.concat(state["found"], F.array(done["found"])).alias("found")))

    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"))
    runs = _let(parts, lambda all_parts: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / RUN).cast("int")),
                                                     lambda i: F.slice(all_parts, i * RUN + 1, F.lit(RUN))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.aggregate(runs, start, add_run, lambda state: F.flatten(state["found"]))


def _base_spans(text: Column) -> Column:
    """All pattern spans of a text, by kind as listed and then by start."""
    none = F.array().cast(SPAN)
    email = F.when(text.contains("@"), find_spans(text, "email", F.lit(PATTERNS["email"]))).otherwise(none)
    numbers = F.concat(*(find_spans(text, kind, F.lit(PATTERNS[kind])) for kind in ("ip", "card", "phone")))
    return F.concat(email, F.when(text.rlike("[0-9]"), numbers).otherwise(none))


def revealing_words(docs: DataFrame) -> DataFrame:
    """(value, word, disclosure) for words that disclose a value found in ``docs`` (text, spans), over all documents."""
    around = docs.where(F.size("spans") > 0).select("text", F.explode("spans").alias("s")).select(
        F.col("s.value").alias("value"),
        F.col("text").substr(F.greatest(F.lit(1), F.col("s.start") + 1 - CONTEXT_CHARS), F.least("s.start", F.lit(CONTEXT_CHARS))).alias("before"),
        (F.col("s.start") > CONTEXT_CHARS).alias("cut_before"), (F.char_length("text") > F.col("s.end") + CONTEXT_CHARS).alias("cut_after"),
        F.col("text").substr(F.col("s.end") + 1, F.lit(CONTEXT_CHARS)).alias("after"))
    # A word cut by the window's edge is not a word.
    whole = [F.when(F.col(f"cut_{side}"), F.regexp_replace(side, edge, "")).otherwise(F.col(side)) for side, edge in (("before", r"^\p{L}+"), ("after", r"\p{L}+$"))]
    context = F.concat_ws(" ", *whole)
    words, names = (F.array_distinct(F.transform(F.regexp_extract_all(context, F.lit(pattern), 0), F.lower)) for pattern in (WORD, NAME))
    contexts = around.groupBy("value", words.alias("words")).agg(F.count("*").alias("times"), F.max(names).alias("names"))
    values = contexts.groupBy("value").agg(F.sum("times").alias("occurrences"))
    shared = contexts.select("value", "times", "names", F.explode("words").alias("word")).groupBy("value", "word") \
        .agg(F.count("*").alias("contexts"), F.sum("times").alias("near"), F.max(F.array_contains("names", F.col("word"))).alias("named")) \
        .where("contexts > 1 or named").join(values, "value")
    everywhere = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    size = docs.agg(F.sum(F.char_length("text")).alias("chars")).select((F.col("chars") / (2 * CONTEXT_CHARS) + 1).alias("windows"))
    joined = shared.join(everywhere, "word").join(F.broadcast(size))
    lost = F.log2(F.greatest(F.col("n") / F.col("near"), F.lit(1.0)))
    content = F.log2(F.greatest(F.col("windows") / F.col("occurrences"), F.lit(1.0)))
    known = F.col("contexts") / (F.col("contexts") + DISCOUNT)
    return joined.select("value", "word", F.when(content > 0, known * (1 - lost / content)).otherwise(0.0).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def _place(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FILTER_PLACES)).cast("int")


def _any_of(words: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.concat_ws("|", words), F.lit(r")(?!\p{L})"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``spans`` and ``sanitised`` added.

    ``spans`` are (kind, start, end, value), end exclusive, in code points: email, ip, card, phone, then ``general`` and
    ``removed`` for words that disclose a value found in any document.  ``sanitised`` is the text with values and general
    words replaced by their kind in brackets and removed words taken out.  A null text has no spans and stays null.
    Repeated rows are treated alike; a word is judged by the value that it discloses most.  Input columns with an added name are replaced.
    """
    docs = docs.drop("spans", "sanitised")
    found = docs.withColumn("spans", F.coalesce(_base_spans(F.col("text")), F.array().cast(SPAN)))
    # Written tables have a known size, so small ones are broadcast and the texts stay where they are.
    revealing = written(revealing_words(found).groupBy("word").agg(F.max("disclosure").alias("disclosure")), "revealing_words")
    strong = F.col("disclosure") >= REMOVE
    held = found.select(F.col("doc_id").alias("_id"), F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0))).alias("word"))
    # Few words can be revealing ones.  A table of hashes that never exceeds its fixed size tells which, so only these are moved for the exact join.
    places = revealing.select(_place(F.col("word")).alias("_place")).distinct()
    held = held.join(F.broadcast(places), _place(F.col("word")) == F.col("_place"), "left_semi")
    words = written(held.join(revealing, "word").groupBy("_id").agg(
        F.collect_set(F.when(~strong, F.col("word"))).alias("_general"), F.collect_set(F.when(strong, F.col("word"))).alias("_removed")), "revealing_words_held")
    joined = found.join(words, found["doc_id"].eqNullSafe(words["_id"]), "left")
    extra = [F.when(F.size(column) > 0, find_spans(F.col("text"), kind, _any_of(F.col(column)))).otherwise(F.array().cast(SPAN))
             for kind, column in (("general", "_general"), ("removed", "_removed"))]
    spanned = joined.withColumn("spans", F.concat("spans", *extra)).drop("_id", "_general", "_removed")
    return spanned.withColumn("sanitised", _sanitised(F.col("text"), F.col("spans")))


def _sanitised(text: Column, spans: Column) -> Column:
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "removed", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        added = F.concat(state["out"], text.substr(state["at"] + 1, span["start"] - state["at"]), label)
        fits = span["start"] >= state["at"]
        return F.struct(F.when(fits, span["end"]).otherwise(F.greatest(state["at"], span["end"])).alias("at"),
                        F.when(fits, added).otherwise(state["out"]).alias("out"))

    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                       lambda state: F.concat(state["out"], text.substr(state["at"] + 1, F.char_length(text))))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    base = F.filter("spans", lambda s: s["kind"].isin(*PATTERNS))
    return found.select("doc_id", *(_count(kind) for kind in PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
