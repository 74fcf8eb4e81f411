"""Personal data in texts: patterns propose, checksums confirm, nearby words adjust.

Every kind of personal data has a pattern. What it finds must pass the kind's
test: parts of an address in range, the Luhn digit of a card, the mod-97 remainder
of a bank account. The words around a span then raise or lower its score, and a
kind without a checksum is reported only where such words speak for it.
Everything runs as built-in Spark functions in one pass, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import read_table, whole_text

SPAN = "struct<start:int,rank:int,kind:string,end:int,score:double>"
# Code points before and after a span that are searched for telling words.
CONTEXT = 40
CONTEXT_WEIGHT = 0.3
# Kinds without a checksum count from this score on; the same score makes a span a likely one.
LIKELY = 0.5
# Spans located together; keeps the work on a text in proportion to its spans.
BLOCK = 1000
# Words that speak against any kind of personal data.
MISLEADING = r"(?i)\b(?:example|sample|dummy|version|release|invoice|order|isbn|sku|serial)\b"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def parts_in_range(match: Column) -> Column:
    """No part of a dotted address is above 255, whatever zeros lead it."""
    return ~F.exists(F.split(match, "[.]"), lambda part: F.length(F.ltrim(part, F.lit("0"))) > 3) & ~F.exists(
        F.split(match, "[.]"), lambda part: F.right(part, F.lit(3)).cast("int") > 255)


def passes_luhn(match: Column) -> Column:
    return F.length(digits(match)).between(14, 19) & F.call_function("luhn_check", digits(match))


def passes_mod_97(match: Column) -> Column:
    """The account number, its first four characters last and letters as 10 to 35, leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.left(plain, F.lit(4))), "")

    def add(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.length(plain).between(15, 34) & (F.aggregate(turned, F.lit(0), add) == 1)


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found, tested and scored."""

    pattern: str
    test: Callable[[Column], Column]
    score: float
    words: str
    hint: str  # a plain pattern that every text with a match contains
    always: bool = True


# Runs are read from their beginning only (or from the last match on), so long runs cost one look.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                  lambda m: F.lit(True), 0.8, "e-?mail|mail|contact|write|reply", "@"),
    "ip": Kind(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", parts_in_range, 0.5,
               "ip|address|host|server|client|login|visitor", r"[0-9]\.[0-9]"),
    "card": Kind(r"[0-9](?:[\x20-]?[0-9])++", passes_luhn, 0.7,
                 "card|visa|mastercard|credit|debit|payment|cvv|expires", "[0-9](?:[ -]?[0-9]){13}"),
    "phone": Kind(r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(digits(m)).between(10, 15), 0.6,
                  "phone|tel|telephone|call|mobile|cell|fax|whatsapp", r"\+[0-9]"),
    "iban": Kind(r"\b[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?:\x20?[A-Z0-9]{0,2}[0-9])?\b",
                 passes_mod_97, 0.9, "iban|account|bank|transfer|konto|cuenta|compte", "[A-Z]{2}[0-9]{2}"),
    "ssn": Kind(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda m: F.lit(True), 0.3,
                "ssn|social security|tax id|taxpayer", "[0-9]-[0-9]{2}-[0-9]", always=False),
}
BASE_KINDS = ("email", "ip", "card", "phone")


def spans_of(text: Column, name: str) -> Column:
    """All spans of one kind from the left, as an array of SPAN in code points, ends exclusive.

    The texts between matches give the positions. A match that fails its test is
    dropped and still uses up its text.
    """
    kind, rank = KINDS[name], list(KINDS).index(name)
    none = F.array().cast(f"array<{SPAN}>")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    rows = F.arrays_zip(matches.alias("match"), between.alias("before"), F.slice(between, 2, F.size(between)).alias("after"))

    def add(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["before"])
        end = start + F.length(row["match"])
        near = F.concat_ws(" ", F.right(row["before"], F.lit(CONTEXT)), F.left(row["after"], F.lit(CONTEXT)))
        score = (F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.words})\b"), CONTEXT_WEIGHT).otherwise(0.0)
                 - F.when(near.rlike(MISLEADING), CONTEXT_WEIGHT).otherwise(0.0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), end.alias("end"),
                        F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 2).alias("score"))
        holds = kind.test(row["match"]) & (F.lit(True) if kind.always else score >= LIKELY)
        return F.struct(end.alias("at"), F.concat(state["spans"], F.when(holds, F.array(span)).otherwise(none)).alias("spans"))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: s.withField("start", s["start"] + state["at"])
                            .withField("end", s["end"] + state["at"]))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    def locate(rows: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(rows), F.lit(1)), F.lit(BLOCK)),
                             lambda first: F.aggregate(F.slice(rows, first, F.lit(BLOCK)), begin, add))
        return F.aggregate(blocks, begin, append, lambda s: s["spans"])

    begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    # There is one text more than matches. A lambda over one element binds the matches, so they are found once.
    found = F.transform(F.array(rows), lambda r: locate(F.slice(r, 1, F.size(r) - 1)))
    return F.when(text.rlike(kind.hint), found[0]).otherwise(none)


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text), in order of start, then kind.

    A span holds start, rank (of its kind), kind, end and score (0 to 1). A null
    text is an empty one and has no span. Repeated rows each give their own row,
    and other columns are left out.
    """
    text = F.col("text")
    return (docs.select("doc_id", whole_text().alias("text"))
            .select("doc_id", F.array_sort(F.concat(*[spans_of(text, name) for name in KINDS])).alias("spans")))


def mask_personal_data(docs: DataFrame, least_score: float = LIKELY) -> DataFrame:
    """``docs`` (with a text) where every span of at least this score reads ``<kind>``; nothing else changes.

    Of spans that overlap, the one that begins first names the mask. ``n_chars``, where there is such a
    column, follows the new text.
    """
    row, text = F.struct(*[F.col(c) for c in docs.columns]), F.col("row.text")
    spans = F.filter(F.array_sort(F.concat(*[spans_of(F.coalesce(text, F.lit("")), name) for name in KINDS])),
                     lambda s: s["score"] >= least_score)

    def cut(state: Column, span: Column) -> Column:
        upto = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]),
                        F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], upto).otherwise(state["out"]).alias("out"))

    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    new = docs.select(row.alias("row")).select("row", spans.alias("spans")).select("row", masked.alias("masked"))
    values = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return new.select(*[values[c].alias(c) if c in values and (c == "text" or "n_chars" in docs.columns) else F.col(f"row.`{c}`").alias(c)
                        for c in docs.columns])


def as_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of all documents.

    Returns doc_id, the number of spans of each kind, base_sha256 (of the spans of
    e-mail, address, card and phone number), spans (all of them) and n_likely
    (spans whose surroundings and tests make a score of at least 0.5).
    """
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = {name: (F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in KINDS}
    return personal_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *[counts[name] for name in BASE_KINDS], F.sha2(as_text(base), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"), *[counts[name] for name in KINDS if name not in BASE_KINDS],
        F.size(F.filter("spans", lambda s: s["score"] >= LIKELY)).cast("long").alias("n_likely"))
