"""Finding and masking personal data with SQL functions alone.

A regular expression for each kind proposes spans. Validators confirm them: part values of an address, Luhn
for card numbers, mod-97 for bank accounts, the number of digits of a phone. Words near a span
then raise or lower its score. The patterns give up no match and never look at a character more than
a few times, however long a run of digits or letters is.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.sources.tables import read_table


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    places = F.sequence(F.lit(1), F.length(digits))
    total = F.aggregate(
        places, F.lit(0),
        lambda n, i: n + F.when((F.length(digits) - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int")).otherwise(
            F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), F.substring(digits, i, F.lit(1)).cast("int") + 1)
        ),
    )
    return total % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an international bank account number leaves remainder 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))
    rest = F.aggregate(
        F.split(moved, "(?<=.)(?=.)"), F.lit(0),
        lambda n, c: F.when(c <= "9", n * 10 + F.ascii(c) - 48).otherwise(n * 100 + F.ascii(c) - 55) % 97,
    )
    return rest == 1


class Kind(NamedTuple):
    """A kind of personal data; ``needs`` is a string without which a text holds none."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    score: float
    context: str


_LOCAL = "[A-Za-z0-9._%+-]"
#: Kinds in the order that spans with equal starts are listed in. The first four are always reported.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda h: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", lambda h: h.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}"), 0.5, "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", lambda h: F.when(F.length(_digits(h)).between(14, 19), luhn(_digits(h))).otherwise(False), 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda h: F.length(_digits(h)).between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "", mod97, 0.9, "iban|account|bank"),
)
BASE = ("email", "ip", "card", "phone")
#: Characters on either side in which context words count, what they add to a score, and the least score of other kinds.
NEAR, CONTEXT_SCORE, LEAST_SCORE = 40, 0.1, 0.5

_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` plus ``personal_data``, spans (start, rank, end, kind, score) by start and kind.

    Places count characters from 0, the end is exclusive. Null and empty texts have no spans. A column of
    that name is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    names = [f"_hits_{kind.name}" for kind in KINDS], [f"_gaps_{kind.name}" for kind in KINDS]
    digits = content.rlike("[0-9]")
    hits = {
        name: F.when(
            (F.contains(content, F.lit(kind.needs)) if kind.name == "email" else digits & F.contains(content, F.lit(kind.needs))),
            F.regexp_extract_all(content, F.lit(kind.pattern), F.lit(0)),
        )
        for kind, name in zip(KINDS, names[0])
    }
    gaps = {gap: F.when(F.size(hit) > 0, F.split(content, kind.pattern, -1)) for kind, hit, gap in zip(KINDS, *names)}

    def spans(rank: int, kind: Kind, hit: str, gap: str) -> Column:
        # Zipped, as a column looked up inside the function would be split anew for every hit. The last gap has no hit.
        sizes = F.zip_with(F.col(hit), F.col(gap), lambda h, g: F.struct(h.alias("hit"), F.length(g).alias("gap")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string>>").alias("found"))

        def place(done: Column, one: Column) -> Column:
            begin = done["at"] + one["gap"]
            end = begin + F.length(one["hit"])
            new = F.array(F.struct(begin.alias("start"), end.alias("end"), one["hit"].alias("hit")))
            return F.struct(end.alias("at"), F.concat(done["found"], F.when(one["hit"].isNotNull() & kind.valid(one["hit"]), new).otherwise(F.array().cast("array<struct<start:int,end:int,hit:string>>"))).alias("found"))

        def scored(span: Column) -> Column:
            near = F.substring(content, F.greatest(span["start"] - NEAR, F.lit(0)) + 1, span["end"] - span["start"] + 2 * NEAR)
            score = kind.score + F.when(near.rlike(f"(?i)\\b(?:{kind.context})"), CONTEXT_SCORE).otherwise(-CONTEXT_SCORE)
            return F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind.name).alias("kind"), F.round(score, 2).alias("score"))

        found = F.transform(F.aggregate(sizes, start, place)["found"], scored)
        if kind.name not in BASE:
            found = F.filter(found, lambda s: s["score"] >= LEAST_SCORE)
        return F.coalesce(F.when(F.size(hit) > 0, found), F.array().cast(f"array<{_SPAN}>"))

    every = F.concat(*(spans(rank, *x) for rank, x in enumerate(zip(KINDS, *names))))
    return (
        documents.drop("personal_data").withColumns(hits).withColumns(gaps)
        .withColumn("personal_data", F.array_sort(every)).drop(*names[0], *names[1])
    )


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every confirmed span of the texts by its kind in brackets, such as ``[email]``.

    Kinds are masked one after another, so of overlapping spans the first kind's is masked and what is left
    of the other is looked at again. Null stays null.
    """
    for kind in (KINDS[0], KINDS[4], KINDS[2], KINDS[3], KINDS[1]):
        hits = F.regexp_extract_all(F.col(text), F.lit(kind.pattern), F.lit(0))
        shown = F.transform(F.col("_hits"), lambda h: F.when(kind.valid(h), f"[{kind.name}]").otherwise(h))
        parts = F.zip_with(F.split(F.col(text), kind.pattern, -1), F.col("_shown"), lambda gap, shown: F.concat(gap, F.coalesce(shown, F.lit(""))))
        documents = (
            documents.withColumn("_hits", F.when(F.contains(F.col(text), F.lit(kind.needs)), hits))
            .withColumn("_shown", F.when(F.size("_hits") > 0, shown))
            .withColumn(text, F.when(F.col("_shown").isNotNull(), F.array_join(parts, "")).otherwise(F.col(text)))
            .drop("_hits", "_shown")
        )
    return documents


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it has, and where."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = {f"n_{k}": F.size(F.filter("personal_data", lambda s: s["kind"] == k)).cast("long") for k in BASE}
    base = F.filter("personal_data", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id", *(c.alias(name) for name, c in count.items()), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )
