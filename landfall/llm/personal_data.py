"""Personal data in texts: fixed formats first, then whatever stands where they stand.

E-mail addresses, IPv4 addresses, payment cards and phone numbers are found by
their form. They seed a bootstrap. The two words before a seed make a lexical
pattern; a pattern is trusted as far as the other identifier-like instances that
follow it are known to be of one kind, and an instance as far as its best
pattern is. Scores travel a few times between patterns and instances. Instances
behind patterns of high confidence are then marked too, although no fixed format
knows them.

Everything is a DataFrame operation. Spans count code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.text import SPACES, let, row_key, running
from landfall.operators.joins import bounded_broadcast
from landfall.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
# The formats, written so that no character is tried from many starts: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+,
# [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+), [0-9]([\x20-]?[0-9])+ and \+[0-9][\x20().0-9-]+[0-9].
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A word with a digit, @ or +, and what follows it in digits and brackets.
INSTANCE = (r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@+]*+[0-9@+][^\x20\x09-\x0D]*+"
            r"(?:\x20[0-9().-]++(?![^\x20\x09-\x0D]))*+")
ROUNDS = 3
MIN_CONFIDENCE = 0.7
# Distinct seeds that a pattern needs.
MIN_SUPPORT = 3
# The last word of a text, and the one before it if there is one.
LAST_WORDS = r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++)?[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+\z"
_SPAN = "struct<start:int,end:int,value:string,before:string>"


def matches(text: Column, pattern: str, context: bool = False) -> Column:
    """All leftmost non-overlapping matches: where they lie, what they hold and, with ``context``, the two words before them.

    Context does not reach back over an earlier match.
    """
    def placed(found: Column, between: Column) -> Column:
        def span(value: Column, begin: Column, gap: Column) -> Column:
            before = F.regexp_extract(gap, LAST_WORDS, 0) if context else F.lit("")
            return F.struct(begin.alias("start"), (begin + F.length(value)).alias("end"), value.alias("value"), before.alias("before"))

        lengths = F.transform(found, lambda value, i: F.length(F.get(between, i)) + F.length(value))
        return let(lengths, lambda sizes: running(sizes, lambda a, b: a + b, lambda before: F.transform(
            found, lambda value, i: span(value, before(i) + F.length(F.get(between, i)), F.get(between, i)))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, F.array().cast(f"array<{_SPAN}>")).otherwise(
            let(F.split(text, pattern), lambda between: placed(found, between))))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
            "card": F.length(digits).between(13, 19) & F.call_function("luhn_check", digits),
            "phone": F.length(digits).between(9, 15)}[kind]


def formatted_spans(text: Column) -> Column:
    """``kind`` (by number), ``start`` and ``end`` of everything that has one of the fixed formats, in that order."""
    present = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}

    def of_kind(number: int, kind: str) -> Column:
        found = F.when(present.get(kind, text.rlike("[0-9]")), matches(text, FORMATS[kind])).otherwise(
            F.array().cast(f"array<{_SPAN}>"))
        return F.transform(F.filter(found, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
            F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(*[of_kind(number, kind) for number, kind in enumerate(KINDS)])


def _format_of(value: Column) -> Column:
    """Number of the first kind that some part of the value has the format of, or null."""
    present = {"email": F.contains(value, F.lit("@")), "phone": F.contains(value, F.lit("+"))}
    return F.coalesce(*[F.when(present.get(kind, F.lit(True)) & F.exists(
        F.regexp_extract_all(value, F.lit(FORMATS[kind]), F.lit(0)), lambda v: _valid(kind, v)), F.lit(number))
        for number, kind in enumerate(KINDS)])


def _instances(text: Column) -> Column:
    """Identifier-like instances with the words before them, and the kind whose format they have, if any.

    Instances without a word before them have no context to learn from and are left out.
    """
    def last_words(before: Column) -> Column:
        return F.lower(F.array_join(F.array_remove(F.split(before, SPACES), ""), " "))

    found = F.when(text.rlike("[0-9@+]"), matches(text, INSTANCE, context=True)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    return F.transform(F.filter(found, lambda m: m["before"] != ""), lambda m: let(
        F.regexp_extract(m["value"], r"[.,;:!?\x22')\]]*$", 0), lambda tail: F.struct(
            m["start"].alias("start"), (m["end"] - F.length(tail)).alias("end"), last_words(m["before"]).alias("context"),
            F.left(m["value"], F.length(m["value"]) - F.length(tail)).alias("instance"), _format_of(m["value"]).alias("seed"))))


def trusted_patterns(links: DataFrame) -> DataFrame:
    """(``context``, ``kind``) of the patterns whose instances are of one kind with high confidence.

    ``links`` has one row for each ``context`` and ``instance`` that occur
    together, with the ``seed`` kind of the instance or null.
    """
    seeds = links.where("seed is not null").groupBy("instance").agg(F.min("seed").alias("kind")).withColumn("trust", F.lit(1.0))
    sizes = links.groupBy("context").agg(F.count_distinct("instance").alias("n"))
    known = seeds
    for _ in range(ROUNDS):
        # One further instance of no kind is assumed, so that few instances prove little.
        patterns = (links.select("context", "instance").distinct().join(known, "instance").groupBy("context", "kind")
                    .agg(F.sum("trust").alias("total"), F.count(F.lit(1)).alias("support"))
                    .where(F.col("support") >= MIN_SUPPORT).join(sizes, "context")
                    .withColumn("confidence", F.col("total") / (F.col("n") + 1)).where(F.col("confidence") >= MIN_CONFIDENCE / 2))
        reached = (links.where("seed is null").join(patterns, "context").groupBy("instance")
                   .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"), F.max("confidence").alias("trust")))
        known = seeds.unionByName(reached)
    return (patterns.where(F.col("confidence") >= MIN_CONFIDENCE).groupBy("context")
            .agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind")))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``base`` and ``spans`` for every row of ``docs``.

    ``base`` holds the spans of the fixed formats, ``spans`` those and the ones
    that patterns found, each as ``kind``, ``start`` and ``end``, sorted. Null
    and blank texts have none. ``text_key`` tells rows with a repeated id apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = cut_lineage(docs.sparkSession, docs.select("doc_id", text.alias("text"), row_key(F.col("text")).alias("text_key"))
                       .withColumn("base", formatted_spans(F.col("text")))
                       .select("doc_id", "text_key", "base", _instances(F.col("text")).alias("instances")))
    single = rows.where(F.size("instances") > 0).select("doc_id", "text_key", F.explode("instances").alias("i")).select(
        "doc_id", "text_key", "i.start", "i.end", "i.context", "i.instance", "i.seed")
    links = single.groupBy("context", "instance").agg(F.min("seed").alias("seed"))
    found = (single.where("seed is null").join(trusted_patterns(links), "context")
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("kind", "start", "end")).alias("more")))
    f = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "more")
    return (rows.join(f, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "text_key", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(
                F.sort_array(F.concat("base", "more"))).alias("spans")))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; other columns stay as they are.

    Overlapping spans are replaced together, under the kind of the first.
    """
    found = cut_lineage(docs.sparkSession, personal_data(docs).where(F.size("spans") > 0).groupBy(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.first("spans").alias("_spans")))
    ordered = F.sort_array(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                     s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def cleaned(spans: Column) -> Column:
        # Each span replaces the text from its start on, and keeps what lies between it and the next one.
        def part(s: Column, i: Column, reach: Callable[[Column], Column]) -> Column:
            following = F.coalesce(F.get(spans, i + 1)["start"], F.length("text"))
            end = reach(i + 1)
            name = F.when((i > 0) & (reach(i) > s["start"]), F.lit("")).otherwise(F.get(names, s["kind"]))
            return F.concat(name, F.substring("text", end + 1, F.greatest(F.lit(0), following - end)))

        parts = let(F.transform(spans, lambda s: s["end"]), lambda ends: running(
            ends, F.greatest, lambda reach: F.transform(spans, lambda s, i: part(s, i, reach))))
        return F.concat(F.left("text", F.get(spans, F.lit(0))["start"]), F.array_join(parts, ""))

    joined = docs.withColumn("_row", row_key(F.col("text"))).join(
        bounded_broadcast(found), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_row") == F.col("_key")), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(let(ordered, cleaned))).select(*docs.columns)
