"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh in.

Everything is a column expression. A span has its kind, its start and end in code
points (end exclusive) and a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,order:int,kind:string,score:double>>"
#: Spans below this score are left alone.
LEAST_SCORE = 0.6
#: Characters before and behind a span in which words count as its context.
CONTEXT = 40


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _card(found: Column) -> Column:
    return F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found))


def _iban(found: Column) -> Column:
    """Mod-97: with the first four characters last and letters as 10 to 35, the remainder is 1."""
    plain = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), step) == 1)


#: Characters of an account number behind its country and check digits.
_IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST",
    22: "IS TR", 23: "BI DJ FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HN HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU",
}


def _iban_pattern() -> str:
    """The length that the country prescribes, so that words behind a number stay out; else as far as it goes."""
    known = "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}(?![A-Za-z0-9])" for n, codes in _IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?:{known}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}(?![A-Za-z0-9]))"


@dataclass(frozen=True)
class Kind:
    """A pattern with its check. Quantifiers don't give back, so long texts take linear time."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str = ""
    sign: str = ""  # a text without it has no span of this kind


#: The first four always reach the least score; the others need their checksum or context.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.9, "mail|contact", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"), 0.7, "address|server|host", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card, 0.8, "card|visa|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(10, 15), 0.7, "phone|call|tel|mobile", "+"),
    Kind("iban", _iban_pattern(), _iban, 0.9, "iban|account|konto|compte|cuenta"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "ssn|social security|taxpayer"),
)


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Every match of one kind with its place: the lengths of all before it, and of the gaps between."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        gaps = F.split(text, kind.pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

        def add(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.char_length(pair["gap"])
            end = begin + F.char_length(pair["found"])
            span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
        return F.aggregate(pairs, start, add, lambda s: s["spans"])

    def scored(span: Column) -> Column:
        around = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), span["end"] - span["start"] + 2 * CONTEXT)
        more = F.when(F.lower(around).rlike(kind.context), 0.3).otherwise(0.0) if kind.context else F.lit(0.0)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
            F.least(F.lit(1.0), F.lit(kind.score) + more).alias("score"),
        )

    spans = F.transform(F.filter(placed(found), lambda s: kind.valid(s["found"])), scored)
    some = text.rlike(kind.pattern)
    if kind.sign:
        some = F.contains(text, F.lit(kind.sign)) & some
    return F.when(some, F.filter(spans, lambda s: s["score"] >= LEAST_SCORE)).otherwise(F.array().cast(SPANS))


def private_spans(text: str) -> Column:
    """All spans of personal data in the column ``text``, by start and then kind.

    Spans of different kinds may overlap. A missing or empty text has none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    ordered = F.array_sort(F.transform(
        F.concat(*[_spans(whole, k, kind) for k, kind in enumerate(KINDS)]),
        lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s.alias("span")),
    ))
    return F.transform(ordered, lambda s: s["span"])


def redacted(text: str, spans: str) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    whole = F.col(text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise(state["out"]).alias("out"),
        )

    rest = F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(whole, s["at"] + 1, F.char_length(whole))))
    return F.when(F.size(spans) > 0, rest).otherwise(whole)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
