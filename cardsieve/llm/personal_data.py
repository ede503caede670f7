"""Personal data in texts, found and checked with Spark SQL functions only.

Regular expressions propose spans. Checks confirm them: the Luhn sum for card numbers, the
remainder by 97 for IBANs, ranges and digit counts for addresses and phone numbers. Each span has
a score that words just before it can raise, and spans below a threshold are left out. Patterns
use possessive quantifiers and start only where a run of their characters starts, so long runs
cost linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.tables import unused_name
from cardsieve.sources.tables import read_table

#: Spans with a lower score are left out.
MIN_SCORE = 0.5
#: Context words count within this many characters before a span.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its score without context, and the words that raise it by 0.3."""

    name: str
    pattern: str
    score: float
    context: str


#: How many characters the IBANs of each country have, without spaces.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """An IBAN as long as its country's are, so that no word or number behind it is taken in; others in groups of four."""
    kinds = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    listed = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    kinds.append(rf"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.7, "mail|contact|write to"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.7, "card|visa|credit|debit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), 0.7, "iban|account|konto"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, "ssn|social security"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a Luhn sum divisible by 10."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 0, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Whether an IBAN without spaces leaves 1 by 97 once its first four characters move to the end."""
    moved = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        value = F.when(char.between("0", "9"), char.cast("int")).otherwise(F.ascii(char) - 55)
        return F.when(value > 9, (rest * 100 + value) % 97).otherwise((rest * 10 + value) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), add) == 1


def _confirmed(kind: str, hit: Column) -> Column:
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(hit)).between(13, 19) & passes_luhn(_digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    if kind == "iban":
        return passes_mod97(F.regexp_replace(hit, " ", ""))
    return F.lit(True)


def _spans(kind: Kind, text: Column, hits: Column) -> Column:
    """The confirmed spans of one kind; positions add up from the lengths of hits and of the text between them."""
    span = "array<struct<kind:string,start:int,end:int,score:double>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begins = state["at"] + F.length(pair["before"])
        ends = begins + F.length(pair["hit"])
        near = F.lower(F.substring(pair["before"], F.greatest(F.length(pair["before"]) - CONTEXT_CHARS + 1, F.lit(1)), F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), 0.3).otherwise(0.0)
        found = F.array(F.struct(F.lit(kind.name).alias("kind"), begins.alias("start"), ends.alias("end"), score.alias("score")))
        keep = _confirmed(kind.name, pair["hit"]) & (score >= MIN_SCORE)
        return F.struct(ends.alias("at"), F.when(keep, F.concat(state["spans"], found)).otherwise(state["spans"]).alias("spans"))

    between = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(hits))
    pairs = F.zip_with(between, hits, lambda before, hit: F.struct(before.alias("before"), hit.alias("hit")))
    return F.when(F.size(hits) == 0, F.array().cast(span)).otherwise(F.aggregate(pairs, start, add)["spans"])


def with_personal_data(documents: DataFrame, name: str = "spans") -> DataFrame:
    """``documents`` with a column ``name``: an array of (kind, start, end, score).

    Positions count code points from 0, the end exclusive. Spans come by kind in the order of
    ``KINDS``, then by start; spans of different kinds may overlap. A NULL or empty text has
    none. A column of that name is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = {unused_name(documents, f"hits_{k.name}"): F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in KINDS}
    found = documents.withColumns(hits)
    return found.withColumn(name, F.concat(*[_spans(k, text, F.col(h)) for k, h in zip(KINDS, hits)])).drop(*hits)


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span of personal data replaced by its kind in angle brackets.

    Overlapping spans become one mark, named for the one that starts first. Other columns stay.
    """
    spans, cut_name = unused_name(documents, "spans"), unused_name(documents, "cut")
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(before, F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(mark))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    cut = F.aggregate(in_order, first, add)
    marked = with_personal_data(documents, spans).withColumn(cut_name, F.when(F.size(spans) > 0, cut))
    rest = F.substring("text", F.col(cut_name)["at"] + 1, F.length("text"))
    text = F.when(F.col(cut_name).isNull(), F.col("text")).otherwise(F.concat(F.array_join(F.col(cut_name)["parts"], ""), rest))
    return marked.withColumn("text", text).select(*documents.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every stored document: counts, a digest of the base kinds' spans, and all spans as text."""
    found = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = of(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
