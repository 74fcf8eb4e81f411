"""Secret scanning with corpus-wide ownership.

Patterns find candidates in every text. How many owners and repositories hold
the same value, with or without a telling keyword, then tells an example that
everybody copies from a credential that belongs to somebody: a value of one owner
that looks random is taken as live, and its bare occurrences are found too. Only
hashes of values are ever kept. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import materialize, read_table, sized_for_join, whole_text

KEYWORD_VALUE = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Kind: pattern, group holding the value, fewest characters of the value. A list order breaks ties of spans.
PATTERNS = {
    "assign": (KEYWORD_VALUE, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Text that could be a bare credential, if ownership says that its value is one.
BARE = ("reuse", r"[A-Za-z0-9+/_.=-]{16,}", 0, 16)
# The same, cut at "=" and at "." or "/" or both or neither: these may border on a value or be part of it.
CUT_BARE = [("reuse", rf"[A-Za-z0-9+_{inner}-]{{16,}}(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?", 0, 16) for inner in ("", ".", "/", "./")]
BORDERS = "=./"
RANKS = {kind: rank for rank, kind in enumerate([*PATTERNS, BARE[0]])}
# A value found with more owners than this is a copied example.
MAX_OWNERS_OF_LIVE = 1
# A credential may be quoted by a few others. Only a value with this many owners is harmless enough to stay in a text.
OWNERS_OF_EXAMPLE = 10
REDACTED = "<secret>"
SPAN = "struct<start:int,rank:int,kind:string,end:int,value_start:int,value:string,random:boolean>"


def looks_random(value: Column) -> Column:
    """At least 16 characters with letters and digits among them."""
    return (F.length(value) >= 16) & value.rlike("[0-9]") & value.rlike("[A-Za-z]")


def spans_of(text: Column, kind: str, pattern: str, group: int, fewest: int) -> Column:
    """All non-overlapping matches from the left, as an array of SPAN in code points, ends exclusive.

    The texts between matches give the positions. Matches with a shorter value
    are found first and dropped afterwards, so they still use up their text.
    Values are named without the borders around them; bare ones also end before
    a full stop or slash and begin after any border.
    """
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    values = F.regexp_extract_all(text, regex, F.lit(group)) if group else whole
    between = F.slice(F.split(text, pattern, -1), 1, F.size(whole))
    rows = F.arrays_zip(between.alias("before"), whole.alias("match"), values.alias("value"))

    def add(state: Column, row: Column) -> Column:
        begin = state["at"] + F.length(row["before"])
        after = begin + F.length(row["match"])
        start, end = begin, after
        if kind == BARE[0]:
            start = after - F.length(F.ltrim(row["match"], F.lit(BORDERS)))
            end = begin + F.length(F.rtrim(row["match"], F.lit("./")))
        span = F.struct(start.alias("start"), F.lit(RANKS[kind]).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), (start if kind == BARE[0] else end - F.length(row["value"])).alias("value_start"),
                        F.sha2(F.btrim(row["value"], F.lit(BORDERS)), 256).alias("value"), looks_random(row["value"]).alias("random"))
        kept = F.when(F.length(row["value"]) >= fewest, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(after.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(rows, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def as_text(spans: Column) -> Column:
    """kind:start:end of every span by start, then kind in the order listed, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Every row of ``docs`` with its spans; the text itself is left behind.

    Returns doc_id, text_id (a hash of the text), base (spans of the patterns)
    and every span in ``spans``, with the owners and repositories of its value
    and whether it is ``live`` and ``private`` (held by fewer owners than an
    example). Bare spans are there if their value looks random and is private.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository"),
                        whole_text().alias("text"))
    found = materialize(found.select(
        "doc_id", "owner", "repository", F.xxhash64("text").alias("text_id"),
        F.concat(*[spans_of(text, kind, *rule) for kind, rule in PATTERNS.items()]).alias("base"),
        F.when(text.rlike(BARE[1]), F.array_distinct(F.filter(F.concat(*[spans_of(text, *rule) for rule in (BARE, *CUT_BARE)]),
                                                              lambda s: s["random"]))).alias("bare")))
    new = F.filter("bare", lambda b: ~F.exists("base", lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    about = ["doc_id", "text_id", "owner", "repository"]
    base = found.select(*about, F.explode("base").alias("span")).withColumn("bare", F.lit(False))
    bare = found.select(*about, F.explode(new).alias("span")).withColumn("bare", F.lit(True))
    known = base.groupBy(F.col("span.value").alias("owned")).agg(F.bool_or("span.random").alias("random"))
    every = materialize(base.union(bare).join(known, F.col("span.value") == F.col("owned")))
    ownership = (every.groupBy(F.col("owned").alias("of_value")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"),
        F.count_distinct(F.when(F.col("owner").isNull(), F.col("repository"))).alias("unowned"))
        # A repository whose owner is unknown speaks for itself.
        .withColumn("holders", F.col("owners") + F.col("unowned"))
        .withColumn("private", F.col("owners") < OWNERS_OF_EXAMPLE))
    judged = (every.join(ownership, F.col("owned") == F.col("of_value"))
              .withColumn("live", F.col("random") & (F.col("holders") <= MAX_OWNERS_OF_LIVE))
              .where("not bare or random and private").drop("owner", "repository").distinct()
              .groupBy("doc_id", "text_id")
              .agg(F.collect_list(F.struct("span.start", "span.rank", "span.kind", "span.end", "span.value_start",
                                           "holders", "repositories", "live", "private")).alias("spans")))
    judged = judged.select(F.col("doc_id").alias("of_doc"), F.col("text_id").alias("of_text"), "spans")
    return (found.join(judged, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_id") == F.col("of_text")), "left")
            .select("doc_id", "text_id", "base", "spans"))


def secret_spans(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """Find secrets in ``docs`` (doc_id, text and the two ownership columns).

    Returns one row for each input row: doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the spans that patterns find), spans (all, as text), n_live
    (spans whose value one owner holds and that looks random) and n_copied
    (spans of values that several owners hold). A null text is an empty one and
    has no span. A row without an owner counts by its repository.
    """
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    number = lambda test: F.coalesce(F.size(F.filter("spans", test)), F.lit(0)).cast("long")
    told = F.filter("spans", lambda s: s["live"] | (s["kind"] != BARE[0]))
    return scanned(docs, owner, repository).withColumn("spans", told).select(
        "doc_id", *counts, F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        F.coalesce(as_text(F.col("spans")), F.lit("")).alias("spans"),
        F.when(F.col("spans").isNull(), 0).otherwise(number(lambda s: s["live"])).cast("long").alias("n_live"),
        F.when(F.col("spans").isNull(), 0).otherwise(number(lambda s: s["holders"] > MAX_OWNERS_OF_LIVE))
        .cast("long").alias("n_copied"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of all documents; a source is an owner, a document a repository."""
    return secret_spans(read_table(spark, data_dir, "documents"))


def redact_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """``docs`` with every secret value replaced by ``<secret>``; all rows and columns stay.

    Whatever a pattern finds counts as secret, unless OWNERS_OF_EXAMPLE owners hold it.
    ``n_chars``, where there is such a column, follows the new text.
    """
    secret = scanned(docs, owner, repository).select(
        F.col("doc_id").alias("of_doc"), F.col("text_id").alias("of_text"),
        F.array_sort(F.transform(F.filter("spans", lambda s: s["private"]),
                                 lambda s: F.struct(s["value_start"].alias("start"), s["end"].alias("end")))).alias("cuts"))
    cuts = sized_for_join(materialize(secret.where("size(cuts) > 0").distinct()))
    row = F.col("row")
    text = row["text"]

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        upto = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(REDACTED))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, upto).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("cuts", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))  # so that no column's name can clash
    new = (packed.join(cuts, row["doc_id"].eqNullSafe(F.col("of_doc")) & (F.xxhash64(F.coalesce(text.cast("string"), F.lit(""))) == F.col("of_text")), "left")
           .select("row", F.when(F.col("cuts").isNotNull(), clean).alias("clean")))
    swapped = {"text": F.coalesce("clean", text)}
    if "n_chars" in docs.columns:
        swapped["n_chars"] = F.when(F.col("clean").isNotNull(), F.length("clean")).otherwise(row["n_chars"]).cast("long")
    return new.select(*[swapped.get(c, row[c]).alias(c) for c in docs.columns])
