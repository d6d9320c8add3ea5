"""Personal data: well-formed identifiers, and others that stand where those do.

Addresses, IP numbers, card and phone numbers that follow a known form are found by
pattern. They seed a search by context: the two words before a seed are a lexical
pattern, such as "call me". A pattern is trusted by the share of its occurrences in the
whole corpus that introduce an identifier, an identifier by the patterns it follows, and
each round scores both sides of that graph anew. What follows a trusted pattern and
resembles its kind, such as "ann at example dot org" for addresses, is then personal
data of that kind too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.session import stored
from profileflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: The forms. Possessive repeats and the conditions on what stands before only spare
#: retries in long runs; they change no match.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: At least six digits in a row or in groups.
NUMBER = r"(?<![A-Za-z0-9.@+-])[0-9](?:[\x20./-]?[0-9]){5,}+(?![A-Za-z0-9@])"
AT = r"\x20?(?:[\[({<]\x20?(?i:at)\x20?[\])}>]|(?<=\x20)(?i:at)(?=\x20))\x20?"
DOT = r"(?:\.|\x20?[\[({<]\x20?(?i:dot)\x20?[\])}>]\x20?|\x20(?i:dot)\x20)"
NAME = r"[^\x00-\x20@<>()\[\]{},;:\x22]"
#: What a trusted pattern of each kind may introduce.
LOOSE = {
    "email": rf"(?<!{NAME}){NAME}++(?:@{NAME}+(?<![.!?])|{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++)",
    "ip": r"(?<![A-Za-z0-9.:])(?:[0-9]{1,3}(?:\x20?(?:[.,-]|[\[(]\.[\])]|(?<=\x20)dot(?=\x20))\x20?[0-9]{1,3}){3}"
          rf"|[0-9A-Fa-f]{{1,4}}(?::[0-9A-Fa-f]{{0,4}}){{3,7}})(?![A-Za-z0-9])|{NUMBER}",
    "card": NUMBER,
    "phone": r"(?<![A-Za-z0-9.@+-])\(?[0-9](?:[\x20()./-]{0,3}[0-9]){5,}+(?![A-Za-z0-9@])",
}
#: The last two words of the text before a span.
BEFORE = r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$"
#: Where these words are looked for first; longer ones take a search from the beginning.
BEFORE_CHARS = 80
#: Different seeds that a pattern needs, the share of its occurrences that must
#: introduce identifiers, and rounds of scoring.
LEAST_SEEDS, TRUSTED, ROUNDS = 5, 0.5, 3
#: Size of the table that marks word pairs which may be patterns.
MARKS = 1 << 16


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _small(part: Column) -> Column:
    """Whether a decimal number of any length is at most 255."""
    short = F.ltrim(part, F.lit("0"))
    return (F.length(short) < 3) | ((F.length(short) == 3) & (short <= "255"))


VALID = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), _small),
    "card": lambda found: F.call_function("luhn_check", _digits(found)),
    "phone": lambda found: F.length(_digits(found)).between(9, 15),
}


def _matches(text: Column, form: str, kind: str, valid) -> Column:
    """Array of (start, order, end, kind, found) of the valid matches, in code points."""
    found, between = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)

    def chars(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0), lambda n, part: n + F.length(part))

    def located(all_: Column) -> Column:
        return F.flatten(F.transform(F.array(between), lambda gaps: F.transform(all_, lambda one, i: F.struct(
            (chars(F.slice(gaps, F.lit(1), i + 1)) + chars(F.slice(all_, F.lit(1), i))).alias("start"),
            F.lit(KINDS.index(kind)).alias("order"), one.alias("found")))))

    spans = F.flatten(F.transform(F.array(found), lambda all_: F.when(F.size(all_) > 0, located(all_)).otherwise(
        F.array().cast("array<struct<start:int,order:int,found:string>>"))))
    return F.transform(F.filter(spans, lambda s: valid(s["found"])), lambda s: F.struct(
        s["start"].alias("start"), s["order"].alias("order"), (s["start"] + F.length(s["found"])).alias("end"),
        F.lit(kind).alias("kind"), s["found"].alias("found")))


def known_forms(text: Column) -> Column:
    """All spans of the known forms, leftmost and non-overlapping per kind, by start."""
    return F.array_sort(F.concat(*[_matches(text, FORMS[kind], kind, VALID[kind]) for kind in KINDS]))


def _context(text: Column, start: Column) -> Column:
    """Hash of the two lower-case words before a span, NULL at the beginning of a text."""
    before = F.lower(F.substring(text, F.greatest(F.lit(1), start - BEFORE_CHARS + 1), F.least(start, F.lit(BEFORE_CHARS))))
    one, two = F.regexp_extract(before, BEFORE, 1), F.regexp_extract(before, BEFORE, 2)
    # The words may begin before the part looked at.
    parts = F.split(F.lower(F.substring(text, F.lit(1), start)), r"[\x20\x09-\x0D]+")
    far = F.when(F.get(parts, F.size(parts) - 1) == "", F.xxhash64(
        F.get(parts, F.size(parts) - 3), F.get(parts, F.size(parts) - 2)))
    whole = (start <= BEFORE_CHARS) | before.rlike(r"[\x20\x09-\x0D]" + BEFORE) | ~before.rlike(r"[\x20\x09-\x0D]$")
    return F.when(whole, F.when(two != "", F.xxhash64(one, two))).otherwise(far)


def trusted_patterns(seeds: DataFrame, others: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns (context, order, trust) worth following.

    ``seeds`` and ``others`` hold (context, order, found), with the order of the kind;
    ``texts`` holds all texts, to count how often a pattern occurs at all.
    """
    held = stored(seeds.where("context is not null").groupBy("context", "order", "found")
                  .agg(F.count(F.lit(1)).alias("n")), "private-seeds")
    rich = stored(held.groupBy("context", "order").agg(F.count(F.lit(1)).alias("seeds"))
                  .where(F.col("seeds") >= LEAST_SEEDS), "private-contexts")
    word = F.array_remove(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), "")
    pairs = F.zip_with(word, F.slice(word, F.lit(2), F.greatest(F.lit(0), F.size(word) - 1)),
                       lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    # Most pairs are no pattern, and a table of marks, one for many pairs, tells so at once. Those
    # left are counted before the join: a common pair then meets its patterns once.
    slot = F.pmod("context", F.lit(MARKS)).cast("int")
    marks = bytearray(MARKS)
    for row in rich.select(slot.alias("slot")).distinct().collect():
        marks[row.slot] = 1
    marked = F.substring(F.lit(bytes(marks)), slot + 1, F.lit(1)) == F.lit(b"\x01")
    seen = (texts.select(F.explode(pairs).alias("context")).where(marked)
            .groupBy("context").agg(F.count(F.lit(1)).alias("seen")))
    patterns = stored(rich.join(seen, "context"), "private-patterns")
    edges = stored(held.withColumn("seed", F.lit(1.0)).unionByName(
        others.where("context is not null").groupBy("context", "order", "found").agg(F.count(F.lit(1)).alias("n"))
        .join(rich.select("context", "order"), ["context", "order"]).withColumn("seed", F.lit(0.0)))
        .join(patterns.select("context", "order", "seen"), ["context", "order"]), "private-graph")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        trust = scored.groupBy("context", "order").agg(
            F.least(F.lit(0.999), F.sum(F.col("n") * F.col("score")) / F.max("seen")).alias("trust"))
        values = (edges.join(trust, ["context", "order"]).groupBy("order", "found")
                  .agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("belief")))
        scored = stored(edges.join(values, ["order", "found"])
                        .withColumn("score", F.greatest("seed", "belief")).drop("belief"), "private-scores")
    return trust.where(F.col("trust") >= TRUSTED)


def find_private_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, base and spans.

    Both are arrays of (start, order, end, kind, found) by start, in code points with
    the end exclusive: ``base`` has the known forms, ``spans`` also what contexts
    revealed. A corpus without repeated contexts reveals nothing. NULL counts as an
    empty text. Rows that repeat a doc_id, or have none, are told apart by their text.
    """
    # Fields of a struct are compared with NULL equal to NULL.
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    base = known_forms(F.col("text"))
    loose = F.concat(*[_matches(F.col("text"), LOOSE[kind], kind, lambda found: F.lit(True)) for kind in KINDS])

    def placed(spans: Column) -> Column:
        return F.transform(spans, lambda s: s.withField("context", _context(F.col("text"), s["start"])))

    marked = stored(texts.select("doc_id", placed(base).alias("base"), placed(loose).alias("loose")), "private")
    marked = marked.withColumn("loose", F.filter("loose", lambda n: ~F.exists(
        "base", lambda b: (b["start"] < n["end"]) & (n["start"] < b["end"]))))
    one, other = (marked.select(F.explode(c).alias("x")).select("x.*") for c in ("base", "loose"))
    patterns = trusted_patterns(one, other, texts)
    # A bounded vocabulary of trusted phrases in practice; Spark decides how to join it.
    revealed = (marked.select("doc_id", F.explode("loose").alias("x")).select("doc_id", "x.*")
                .join(patterns, ["context", "order"]).groupBy("doc_id", "start")
                .agg(F.max_by(F.struct("start", "order", "end", "kind", "found"), F.struct("trust", "order")).alias("span"))
                .groupBy("doc_id").agg(F.collect_set("span").alias("more")))
    plain = F.transform("base", lambda s: s.dropFields("context"))
    return marked.select("doc_id", plain.alias("base")).join(revealed, "doc_id", "left").select(
        "doc_id.doc_id", "base", F.array_sort(F.when(F.col("more").isNull(), F.col("base")).otherwise(
            F.concat("base", "more"))).alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_private_data(read_table(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(as_text("base"), 256).alias("base_sha256"), as_text("spans").alias("spans"))
