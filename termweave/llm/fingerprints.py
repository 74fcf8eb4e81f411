"""I-Match document fingerprints over a lexicon of terms of medium rarity.

The lexicon keeps terms whose inverse document frequency lies in a band: neither
so common that every text has them, nor so rare that they may be typing errors.
It is cut at random into subsets; a text gets one hash for each subset, over its
distinct terms there. Together the subsets hold the whole lexicon. Equal texts
agree in all of them, edited ones in those that the edit left alone. Texts with many
lexicon terms use more and smaller subsets, so that a hash covers a term or two.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.tables import materialize, whole_text

# A term belongs to the lexicon if at least and at most this share of the documents has it.
# No more terms than (mean distinct terms of a document) / MIN_SHARE can do so, at any corpus size.
MIN_SHARE, MAX_SHARE = 0.0005, 0.1
SUBSETS = 64  # at least; a power of two, as all numbers of subsets


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-cased words of the text."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def term_lexicon(docs: DataFrame) -> DataFrame:
    """The terms (hashes) of ``docs`` (text) in the frequency band; a term needs two documents at least."""
    total = F.lit(docs.count())
    counts = docs.select(F.explode(distinct_terms(whole_text())).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    return materialize(counts.where((F.col("n") >= F.greatest(F.lit(2), total * MIN_SHARE)) &
                                    (F.col("n") <= F.greatest(F.lit(2), total * MAX_SHARE))).select("term"))


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """One row with the lexicon as an array of small arrays; a term is in the one that its remainder names.

    The lexicon does not grow with the corpus, so every text can be held against it in place.
    """
    places = lexicon.count() // 4 + 1
    filled = lexicon.groupBy(F.pmod("term", F.lit(places)).alias("id")).agg(F.collect_list("term").alias("terms"))
    rows = lexicon.sparkSession.range(places).join(filled, "id", "left").select("id", F.coalesce("terms", F.array().cast("array<long>")).alias("terms"))
    return materialize(rows.agg(F.sort_array(F.collect_list(F.struct("id", "terms"))).alias("all"))
                       .select(F.lit(places).cast("long").alias("_places"), F.col("all.terms").alias("_lexicon")))


def subset_hashes(terms: Column, subsets: Column) -> Column:
    """Four hex digits for each subset, joined by commas; nothing stands for a subset without a term.

    ``terms`` are ascending 32-bit hashes. Their highest bits name the subset, so
    the terms of a subset follow each other, and two neighbours make up one subset
    of a division half as fine. The lowest 16 bits are combined by exclusive or,
    so the hash of both follows from theirs.
    """
    def digits(state: Column) -> Column:
        # The bit above the digits marks a subset that has a term.
        return F.when(state["total"] == 0, "").otherwise(F.right(F.hex(state["total"]), F.lit(4)))

    def state(out: Column, at: Column, total: Column) -> Column:
        return F.struct(out.alias("out"), at.alias("at"), total.alias("total"))

    def upto(old: Column, place: Column) -> Column:
        return F.concat(old["out"], digits(old), F.repeat(F.lit(","), (place - old["at"]).cast("int")))

    def add(old: Column, term: Column) -> Column:
        same = term["place"] == old["at"]
        return state(F.when(same, old["out"]).otherwise(upto(old, term["place"])), term["place"],
                     F.when(same, old["total"]).otherwise(0).bitwiseXOR(term["low"]).bitwiseOR(0x10000))

    placed = F.transform(terms, lambda t: F.struct(F.shiftright((t.cast("long") + 2**31) * subsets, 32).alias("place"),
                                                   t.bitwiseAND(0xFFFF).alias("low")))
    return F.aggregate(placed, state(F.lit(""), F.lit(0).cast("long"), F.lit(0)), add, lambda last: upto(last, subsets - 1))


def fingerprints(docs: DataFrame, lexicon: DataFrame, texts: tuple[str, ...] = ("text",)) -> DataFrame:
    """Replace each column named in ``texts`` by its fingerprint; rows and other columns stay.

    A fingerprint is the row of its subsets' hashes. Texts with the same lexicon terms have the same one. A text without a lexicon
    term, null and empty ones included, is named by a hash of the whole text instead.
    """
    others = [c for c in docs.columns if c not in texts]
    read = docs.select(F.struct(*[docs[c] for c in others]).alias("row"), *[
        column for k, name in enumerate(texts)
        for column in (F.xxhash64(whole_text(name)).alias(f"id{k}"), distinct_terms(whole_text(name)).alias(f"terms{k}"))])

    def known(k: int) -> Column:
        found = F.filter(f"terms{k}", lambda t: F.array_contains(F.get("_lexicon", F.pmod(t, F.col("_places")).cast("int")), t))
        return F.sort_array(F.array_distinct(F.transform(found, lambda t: F.hash(t))))

    held = read.crossJoin(F.broadcast(lexicon_table(lexicon))).select("row", *[
        column for k in range(len(texts)) for column in (f"id{k}", known(k).alias(f"known{k}"))])

    def named(k: int) -> Column:
        subsets = F.greatest(F.lit(SUBSETS), F.pow(2, F.ceil(F.log2(F.size(f"known{k}") + 1)))).cast("long")
        hashes = subset_hashes(F.col(f"known{k}"), subsets)
        return F.when(F.size(f"known{k}") > 0, hashes).otherwise(F.concat(F.lit("text:"), F.hex(f"id{k}")))

    return held.select("row.*", *[named(k).alias(name) for k, name in enumerate(texts)])


def halved(hashes: Column) -> Column:
    """The hashes for half as many subsets."""
    def both(x: Column, y: Column) -> Column:
        number = F.conv(x, 16, 10).cast("long").bitwiseXOR(F.conv(y, 16, 10).cast("long"))
        return F.when(x == "", y).when(y == "", x).otherwise(F.lpad(F.hex(number), 4, "0"))

    return F.zip_with(F.filter(hashes, lambda _, i: i % 2 == 0), F.filter(hashes, lambda _, i: i % 2 == 1), both)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of equal hashes among subsets that either text uses.

    Texts with different numbers of subsets are compared in the coarser division.
    """
    a, b = F.split(one, ","), F.split(other, ",")

    def divided_like(hashes: Column, coarser: Column) -> Column:
        halvings = F.greatest(F.round(F.log2(F.size(hashes) / F.size(coarser))).cast("int"), F.lit(0))
        return F.aggregate(F.array_repeat(F.lit(0), halvings), hashes, lambda finer, _: halved(finer))

    left, right = divided_like(a, b), divided_like(b, a)
    texts = one.startswith("text:") | other.startswith("text:")
    same = F.filter(F.zip_with(left, right, lambda x, y: F.when((x != "") | (y != ""), x == y)), lambda equal: equal.isNotNull())
    share = F.aggregate(same, F.struct(F.lit(0).alias("equal"), F.lit(0).alias("used")), lambda n, equal: F.struct(
        (n["equal"] + equal.cast("int")).alias("equal"), (n["used"] + 1).alias("used")), lambda n: n["equal"] / F.greatest(n["used"], F.lit(1)))
    return F.when(one == other, 1.0).when(texts, 0.0).otherwise(share).cast("double")
