"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is built from SQL functions, so it runs inside the JVM next to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before a span in which context words count.
CONTEXT_CHARS = 48
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans (a Java regular expression that never matches an empty string), which
    reach left over the characters of the class ``before``; ``valid`` confirms a match; ``score`` is what
    a confirmed match is worth, and ``context`` are the words that add 0.4 when one stands shortly
    before it.
    """

    name: str
    pattern: str
    valid: object
    score: float
    context: str
    before: str = ""


def digits(text: Column) -> Column:
    """Only the ASCII digits of ``text``."""
    return F.regexp_replace(text, "[^0-9]", "")


def mod97(text: Column) -> Column:
    """The ISO 7064 remainder of an account number: its first four characters moved to the end,
    letters read as 10 to 35, modulo 97."""
    compact = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    value = lambda c: F.ascii(c) - F.when(c >= "A", F.lit(55)).otherwise(F.lit(48))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda total, c: F.when(c == "", total).otherwise(
        (total * F.when(c >= "A", F.lit(100)).otherwise(F.lit(10)) + value(c)) % 97))


# Characters of an account number (IBAN) by country.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def iban_pattern() -> str:
    """Account numbers of each country's length, in groups of four or without spaces, so that a capital
    word or number that follows is no part of them."""
    rest = lambda n: f"(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    lengths = "|".join(f"(?<=(?:{codes.replace(' ', '|')})..){rest(n)}" for n, codes in IBAN_COUNTRIES.items())
    return rf"[A-Z]{{2}}[0-9]{{2}}(?<![A-Za-z0-9].{{4}})(?:{lengths})(?![A-Za-z0-9])"


# Each pattern begins with the rarest character it can, and its look-behinds then hold it to the start
# of a run of such characters: the same spans as with the plain pattern, in linear time. An address is
# found at its "@", which must follow a local part that no earlier address has taken.
BASE_KINDS = (
    Kind("email", r"@(?<=[A-Za-z0-9._%+-]@)(?<!\G@)[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write to", before="[A-Za-z0-9._%+-]"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"), 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,}+",
         lambda m: (F.length(digits(m)) <= 19) & F.call_function("luhn_check", digits(m)), 0.7,
         "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(9, 15), 0.7, "phone|tel|call|mobile|fax"),
)

EXTRA_KINDS = (
    Kind("iban", iban_pattern(),
         lambda m: mod97(m) == 1, 0.8, "iban|account|bank"),
    Kind("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?<![0-9-].{11})(?![0-9-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.2, "ssn|social security|tax id"),
)


def kind_spans(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind as an array of (start, rank, kind, end, score); offsets in code
    points, the end exclusive. Texts without a match stay on the short path."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)

    def step(m: Column, gap: Column) -> Column:
        """A match with what it takes from the text before it, and the length of the rest of that."""
        taken = F.reverse(F.regexp_extract(F.reverse(gap), f"^{kind.before}+", 0)) if kind.before else F.lit("")
        return F.struct(F.concat(taken, m).alias("m"), (F.length(gap) - F.length(taken)).alias("gap"))

    # Lengths of the text between matches and of the matches add up to each match's position.
    steps = F.zip_with(matches, F.slice(between, 1, F.size(matches)), step)
    empty = F.expr("cast(array() as array<struct<m:string,start:int>>)")
    placed = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), empty.alias("found")),
        lambda done, s: F.struct(
            (done["at"] + s["gap"] + F.length(s["m"])).alias("at"),
            F.concat(done["found"], F.array(F.struct(s["m"].alias("m"), (done["at"] + s["gap"]).alias("start"))))
            .alias("found")),
        lambda done: done["found"])
    confirmed = F.filter(placed, lambda s: kind.valid(s["m"]))

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        near = F.lower(F.substr(text, first + 1, s["start"] - first)).rlike(kind.context)
        return F.struct(s["start"].alias("start"), F.lit(order).alias("rank"), F.lit(kind.name).alias("kind"),
                        (s["start"] + F.length(s["m"])).alias("end"),
                        (F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0)).alias("score"))

    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int,score:double>>)")
    return F.when(text.rlike(kind.pattern), F.transform(confirmed, scored)).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "personal_data",
                       base: tuple[Kind, ...] = BASE_KINDS, extra: tuple[Kind, ...] = EXTRA_KINDS,
                       min_score: float = MIN_SCORE) -> DataFrame:
    """Add ``out``: the spans of personal data in each text, by start and then in the order of kinds.

    Every confirmed span of a ``base`` kind is kept, with its score; those of an ``extra`` kind only
    from ``min_score`` on. Spans of different kinds may overlap. A null or empty text has no spans;
    all rows and columns of ``docs`` are kept as they are, repeated rows included. A column that is
    already called ``out`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [kind_spans(whole, kind, i) for i, kind in enumerate(base)]
    found += [F.filter(kind_spans(whole, kind, len(base) + i), lambda s: s["score"] >= min_score)
              for i, kind in enumerate(extra)]
    return docs.withColumn(out, F.array_sort(F.concat(*found)))
