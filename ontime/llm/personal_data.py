"""Personal data in texts, found by patterns and then by the contexts they occur in.

1. Patterns with checks find e-mail and IP addresses, payment cards and phone
   numbers (``base`` spans).
2. Every word that looks like an identifier is an instance; the words around it
   are its lexical patterns.  Instances that a base span covers are seeds.
3. A pattern is as reliable as the share of its distinct instances that are
   identifiers of one kind; an instance is as reliable as its patterns together.
   Both are worked out in turn, by joins over the pattern-instance graph, until
   no new instance is found.
4. Instances that reliable patterns agree on are marked wherever they occur
   (``discovered`` spans), for example a phone number without a country code
   that follows "call me at".

Everything runs on Spark's own functions.  The text is read once; after that only
identifier-like words and their neighbours move between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.llm.shared import stored, table, text_or_empty

# What identifiers look like.  Possessive quantifiers and look-behinds only keep
# the search linear on long runs of letters or digits; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"

# A word with a digit or an @, and the short groups of digits that continue it.
INSTANCE = r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++(?:\x20(?=\(?[0-9])[0-9()-]{2,9}(?![^\s.,;:!?]))*+"
PUNCTUATION = r"^[^\p{L}0-9+(@]*+"
LEAST_DIGITS, MOST_CHARS = 6, 100  # an instance without an @ has at least so many digits

CONFIDENCE = 0.8
DOUBT = 2  # imagined counterexamples, so that a pattern needs several seeds
ROUNDS = 5


def _digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def _passes(kind: Column, value: Column) -> Column:
    """Whether a match of a kind's pattern is such an identifier."""
    return (F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
            .when(kind == "card", _digits(value).between(13, 19) & F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")))
            .when(kind == "phone", _digits(value).between(9, 15))
            .otherwise(True))


def _no_text() -> Column:
    return F.lit(None).cast("string")


def _match(kind: Column, i: Column, gap: Column, value: Column, words: bool) -> Column:
    """A match, with the length of the text since the match before and, if ``words``, the words around that gap's ends."""
    before = F.regexp_replace(F.regexp_extract(F.lower(F.right(gap, F.lit(80))), r"(\S+\s+\S+)\s*$", 1), r"\s+", " ")
    head = F.regexp_extract(F.lower(F.left(gap, F.lit(40))), r"^\s+(\S+)\s", 1)
    return F.struct(kind.alias("kind"), i.alias("i"), F.length(gap).alias("gap"), value.alias("value"),
                    (before if words else _no_text()).alias("before"), (head if words else _no_text()).alias("head"))


def _matches(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """A row per text (``kind`` null), and one per match and per end of a text that has matches."""
    rows = docs.select(F.col(id_column).alias("id"), text_or_empty(text).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = {**PATTERNS, "instance": INSTANCE}
    for kind, pattern in found.items():
        rows = rows.withColumn(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    parts = [F.array(_match(_no_text(), F.lit(0), F.lit(""), _no_text(), False))]
    for kind, pattern in found.items():
        pairs = F.zip_with(F.split("text", pattern, -1), F.col(kind), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
        numbered = _numbered(pairs, kind)
        parts.append(F.when(F.size(kind) > 0, numbered).otherwise(F.slice(parts[0], 1, 0)))
    return rows.select("row", "id", F.inline(F.concat(*parts)))


def _numbered(pairs: Column, kind: str) -> Column:
    return F.transform(pairs, lambda pair, i: _match(F.lit(kind), i, pair.gap, pair.value, kind == "instance"))


def _spans(matches: DataFrame) -> DataFrame:
    """Base spans and instances with their positions; ``known`` is the kind of the base span that an instance overlaps."""
    size = F.coalesce(F.length("value"), F.lit(0))
    order = Window.partitionBy("row", "kind").orderBy("i")
    placed = (matches.withColumn("end", F.sum(F.col("gap") + size).over(order)).withColumn("start", F.col("end") - size)
              .withColumn("after", F.lead("head").over(order)))
    instance = F.col("kind") == "instance"
    lead = F.length(F.regexp_extract("value", PUNCTUATION, 0))
    core = F.regexp_extract("value", PUNCTUATION + r"(.*[\p{L}0-9)])", 1)
    placed = (placed.withColumn("start", F.when(instance, F.col("start") + lead).otherwise(F.col("start")))
              .withColumn("value", F.when(instance, core).otherwise(F.col("value")))
              .withColumn("end", F.when(instance, F.col("start") + F.length("value")).otherwise(F.col("end"))))
    likely = ((_digits(F.col("value")) >= LEAST_DIGITS) | F.contains("value", F.lit("@"))) & (F.length("value") <= MOST_CHARS)
    kept = placed.where(F.isnull("kind") | F.when(instance, likely).otherwise(F.isnotnull("value") & _passes(F.col("kind"), F.col("value"))))
    # In order of position, a base span overlaps an instance if it began earlier and still runs, or begins inside.
    base = F.when(~instance, F.col("kind"))
    earlier = F.max(F.when(~instance, F.struct("end", "kind"))).over(Window.partitionBy("row").orderBy("start"))
    later = F.min(F.when(~instance, F.struct("start", "kind"))).over(Window.partitionBy("row").orderBy(F.desc("start")))
    return (kept.withColumn("earlier", earlier).withColumn("later", later)
            .withColumn("known", F.when(base.isNotNull(), base).when(F.col("earlier.end") > F.col("start"), F.col("earlier.kind"))
                        .when(F.col("later.start") < F.col("end"), F.col("later.kind")))
            .withColumn("value", F.when(instance, F.lower("value")))
            .select("row", "id", "kind", "start", "end", "value", "before", "after", "known"))


def _lexical_patterns() -> Column:
    """The two words before an instance, and the words on both sides of it."""
    two = F.when(F.col("before") != "", F.concat("before", F.lit(" _")))
    around = F.when((F.col("before") != "") & (F.col("after") != ""),
                    F.concat(F.substring_index("before", " ", -1), F.lit(" _ "), F.col("after")))
    return F.array_compact(F.array(two, around))


def discover(instances: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """``value`` and ``kind`` of the identifiers that reliable patterns reveal.

    ``instances`` has a ``value``, its ``patterns`` and its ``known`` kind or null.
    """
    links = stored(instances.select("value", F.explode("patterns").alias("pattern")).distinct(), "pattern-instances")
    totals = stored(links.groupBy("pattern").agg(F.count("*").alias("total")).where(F.col("total") > DOUBT), "patterns")
    seeds = stored(instances.where("known is not null").groupBy("value").agg(F.min("known").alias("kind"))
                   .withColumn("score", F.lit(1.0)), "seeds")
    scores, found, before = seeds, seeds.limit(0), 0
    for _ in range(ROUNDS):
        reliable = (links.join(scores, "value").groupBy("pattern", "kind").agg(F.sum("score").alias("support"))
                    .join(totals, "pattern").withColumn("confidence", F.col("support") / (F.col("total") + DOUBT))
                    .where(F.col("confidence") >= confidence))
        reliable = stored(reliable, "reliable-patterns")
        found = stored(links.join(reliable, "pattern").join(seeds.select("value"), "value", "left_anti").groupBy("value", "kind")
                       .agg((1 - F.exp(F.sum(F.log(1 - F.col("confidence"))))).alias("score")), "instance-scores")
        now = found.count()
        if now == before:
            break
        scores, before = seeds.unionByName(found), now
    best = found.groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.select("value", F.col("best.kind").alias("kind"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text: str = "text", confidence: float = CONFIDENCE) -> DataFrame:
    """One row per input row: its id, and the ``base`` and ``discovered`` spans.

    A span has a ``kind``, a ``start`` and an ``end`` (code points, end
    exclusive); spans are sorted by kind, as in ``KINDS``, and start.  Base spans
    of one kind never overlap; discovered ones overlap no base span.  Null and
    empty texts have no spans; rows with equal or null ids stay apart.
    """
    spans = stored(_spans(_matches(docs, id_column, text)), "identifier-spans")
    instances = spans.where("kind = 'instance'")
    revealed = discover(instances.select("value", _lexical_patterns().alias("patterns"), "known"), confidence)
    new = instances.where("known is null").drop("kind").join(revealed, "value").withColumn("new", F.lit(True))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(order.alias("order"), "start", "end", "kind")
    every = (spans.where("kind is null or kind != 'instance'").withColumn("new", F.lit(False))
             .unionByName(new.select(*spans.columns, "new")))
    lists = every.groupBy("row", "id").agg(
        F.sort_array(F.collect_list(F.when(F.isnotnull("kind") & ~F.col("new"), span))).alias("base"),
        F.sort_array(F.collect_list(F.when(F.col("new"), span))).alias("discovered"))

    def plain(name: str) -> Column:
        return F.transform(name, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias(name)

    return lists.select(F.col("id").alias(id_column), plain("base"), plain("discovered"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all stored documents: counts and a digest of the base spans, and all spans as text."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s.kind)
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    order = F.array(*map(F.lit, KINDS))
    every = F.array_sort(F.concat("base", "discovered"), lambda a, b: F.when(
        F.array_position(order, a.kind) != F.array_position(order, b.kind),
        (F.array_position(order, a.kind) - F.array_position(order, b.kind)).cast("int"))
        .otherwise(F.signum(a.start - b.start).cast("int")))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(every).alias("spans"),
                        F.size("discovered").cast("long").alias("n_discovered"))
