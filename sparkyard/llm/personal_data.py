r"""Personal data in texts: fixed patterns, and identifiers found by their context.

Four patterns find e-mail and IP addresses, card and phone numbers. These seeds
teach lexical patterns, the word before and the word after a finding. Patterns
and the tokens they surround form a graph that is scored in turns: a pattern is
as good as the tokens it extracts, a token as good as its patterns. Tokens with
digits that no fixed pattern covers, but whose contexts almost always hold
personal data, are reported as ``other``. Where a text starts or ends, or another
value stands beside a token, the word on its other side decides.

All of it is SQL expressions and joins. Positions come from the lengths of what
lies between matches, added up in a window, so texts with very many matches
take linear time. Quantifiers are possessive where that changes no match:
they need no stack, however long a run is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.llm.storage import stored
from sparkyard.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "other")
_MAIL = "A-Za-z0-9._%+-"
_SPACE = r"\x20\x09-\x0D"
# A match starts where a run of its characters starts or the last match ended.
PATTERNS = {
    "email": rf"(?:(?<![{_MAIL}])|\G)[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Tokens that hold a digit: candidates for context patterns.
    "other": rf"(?<![^{_SPACE}])[^{_SPACE}0-9]*+[0-9][^{_SPACE}]*+",
}
# What every match of a kind contains.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+", "other": ""}
_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
LEAST_SEEDS = 5
CONFIDENT = 0.9
TURNS = 2
# Stands for a neighbour where the text starts or ends.
EDGE = " "


def _digits(text: str) -> F.Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: F.Column) -> F.Column:
    """Whether a digit string passes the Luhn check."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    total = F.aggregate(F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, d * 2 - 9).otherwise(d * 2)),
                        F.lit(0), lambda s, d: s + d)
    return total % 10 == 0


def _valid() -> F.Column:
    digits = _digits("match")
    length = F.length(digits)
    return (F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(F.col("kind") == "card", length.between(14, 19) & _luhn(digits))
            .when(F.col("kind") == "phone", length.between(10, 15)).otherwise(True))


def _with_context(kind: str) -> F.Column:
    """A kind's matches with what lies before them and the words on both sides, as
    far as these lie within 40 characters; :data:`EDGE` where the text ends first."""
    gaps, n = f"{kind}_gaps", F.size(kind)
    near = lambda cut, column, i: cut(F.coalesce(F.get(column, i), F.lit("")), F.lit(40))
    word = rf"[^{_SPACE}]"

    def describe(m: F.Column, i: F.Column) -> F.Column:
        # The neighbour may be another match, which the gaps leave out.
        before = F.concat(near(F.right, gaps, i - 1), near(F.right, kind, i - 1), F.right(m["before"], F.lit(40)))
        after = F.concat(F.left(m["after"], F.lit(40)), near(F.left, kind, i + 1), near(F.left, gaps, i + 2))
        return F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), F.char_length(m["before"]).alias("gap"), m["match"].alias("match"),
            F.when((i == 0) & ~m["before"].rlike(word), EDGE).otherwise(F.lower(F.regexp_extract(
                F.right(before, F.lit(40)), rf"({word}++)[{_SPACE}]*+$", 1))).alias("left"),
            F.when((i == n - 1) & ~m["after"].rlike(word), EDGE).otherwise(F.lower(F.regexp_extract(
                F.left(after, F.lit(40)), rf"^[{_SPACE}]*+({word}++)", 1))).alias("right"))

    matches = F.arrays_zip(F.col(kind).alias("match"), F.slice(gaps, 1, n).alias("before"), F.slice(gaps, 2, n).alias("after"))
    return F.coalesce(F.transform(matches, describe), F.array())


def _matches(documents: DataFrame) -> DataFrame:
    """One row per match: ``document, kind, start, end, match, left, right``."""
    # Most texts have neither a digit nor an @ and need no closer look.
    found = documents.where(F.col("text").rlike("[0-9@]")).select(
        "document", F.monotonically_increasing_id().alias("row"), "text", *(
        F.when(F.contains("text", F.lit(SIGNS[k])), F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(k)
        for k, p in PATTERNS.items()))
    between = found.select("document", "row", *KINDS, *(
        F.when(F.size(k) > 0, F.split("text", p, -1)).alias(f"{k}_gaps") for k, p in PATTERNS.items()))
    each = F.flatten(F.array(*map(_with_context, KINDS)))
    rows = between.select("document", "row", F.explode(each).alias("m")).select("document", "row", "m.*")
    order = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("match")
    return (rows.withColumn("end", F.sum(F.col("gap") + length).over(order)).withColumn("start", F.col("end") - length)
            .where(_valid()).select("document", "kind", "start", "end", "match", "left", "right"))


def _discovered(matches: DataFrame) -> DataFrame:
    """Matches of kind ``other`` whose contexts are those of personal data."""
    seeds = matches.where("kind <> 'other'")
    # A token is covered if a seed before it ends after its start, or the next seed starts before its end.
    order = Window.partitionBy("document").orderBy
    seed = F.col("kind") != "other"
    ended = F.max(F.when(seed, F.col("end"))).over(order("start", F.col("kind") == "other").rowsBetween(Window.unboundedPreceding, 0))
    next_start = F.min(F.when(seed, F.col("start"))).over(order(F.desc("start"), F.col("kind") == "other").rowsBetween(
        Window.unboundedPreceding, 0))
    tokens = (matches.withColumn("ended", ended).withColumn("next_start", next_start)
              .where("kind = 'other' and coalesce(ended <= start, true) and coalesce(next_start >= end, true)")
              .drop("ended", "next_start"))
    nodes = seeds.withColumn("seed", F.lit(1.0)).unionByName(tokens.withColumn("seed", F.lit(0.0)))
    edges = stored(nodes.select("match", "seed", F.explode(F.array(
        F.concat(F.lit("<"), "left"), F.concat(F.lit(">"), "right"))).alias("pattern")).where(F.length("pattern") > 1).groupBy(
        "match", "pattern").agg(F.max("seed").alias("seed"), F.count("*").alias("n")), "contexts")
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(TURNS):
        patterns = scored.groupBy("pattern").agg(
            (F.sum(F.col("score") * F.col("n")) / (F.sum("n") + 1)).alias("value"),
            F.sum(F.col("seed") * F.col("n")).alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS)
        instances = edges.join(patterns, "pattern").groupBy("match").agg(F.avg("value").alias("value"))
        scored = edges.join(instances, "match", "left").withColumn(
            "score", F.greatest("seed", F.coalesce("value", F.lit(0.0)))).drop("value")
    good = patterns.where(F.col("value") >= CONFIDENT).select("pattern")
    sides = {"left": "<", "right": ">"}
    for side, sign in sides.items():
        tokens = tokens.withColumn("pattern", F.concat(F.lit(sign), side)).join(
            good.withColumn(f"{side}_good", F.lit(True)), "pattern", "left").drop("pattern")
    # Words decide. Where none stands on either side, text ends and other values must be good patterns themselves.
    word = {s: ~F.col(s).isin("", EDGE) & ~F.col(s).rlike("[0-9@]") for s in sides}
    decides = {s: word[s] | ~word["left"] & ~word["right"] & (F.col(s) != "") for s in sides}
    good_sides = {s: F.coalesce(f"{s}_good", F.lit(False)) for s in sides}
    return tokens.where((good_sides["left"] | good_sides["right"]) & (good_sides["left"] | ~decides["left"])
                        & (good_sides["right"] | ~decides["right"])).drop("left_good", "right_good")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``documents``: the findings as ``start, rank,
    kind, end``, in this order (``rank`` is the kind's place in :data:`KINDS`).

    Positions count characters, ends are exclusive. Of each fixed kind the
    leftmost non-overlapping matches count; kinds may overlap each other. Only
    ``doc_id`` and ``text`` are read; null and empty texts have no findings, and
    repeated rows have the same ones.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "document", F.xxhash64("doc_id", "text"))
    matches = stored(_matches(docs.dropna(subset=["text"]).select("document", "text")).distinct(), "matches")
    spans = matches.where("kind <> 'other'").unionByName(_discovered(matches))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = spans.groupBy("document").agg(F.sort_array(F.collect_list(
        F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))
    return docs.select("doc_id", "document").join(spans, "document", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start: long, rank: long, kind: string, end: long>>")).alias("spans"))


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each row of the table ``documents``."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS[:4]),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
