"""Personal data in texts: patterns, checksums and nearby words.

Regular expressions propose spans, validators (Luhn, modulo 97, ranges) confirm
them, and words close before a span raise or lower its score.  Everything is a
column expression; no Python runs on the executors.

Spans are structs (kind, start, end, score) in characters, end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which context words count.
CONTEXT = 40
#: Spans of less certain kinds stay if they reach this score.
LEAST_SCORE = 0.5
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits pass the Luhn checksum: from the right, every second one counts double, less 9 above 9."""
    numbers = F.transform(F.split(F.reverse(_digits(found)), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    values = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def iban_holds(found: Column) -> Column:
    """Whether an account number is 1 modulo 97 with its first four characters moved to the end and letters as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), lambda a, c: (a * F.when(c.between("0", "9"), 10).otherwise(100) + value(c)) % 97)
    return rest == 1


def _digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.length(_digits(found)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A pattern, what a match must pass, and its score without and with context words before it."""

    name: str
    pattern: str
    holds: Callable[[Column], Column] | None = None
    score: float = 1.0
    context: str = ""
    hint: str = "[0-9]"   # texts without this are not searched further


# Possessive repeats give the same matches as greedy ones here, as what follows can't begin
# inside them, and need neither stack nor retries on very long runs.  A run is tried from
# its first character only: if that fails, so does every later start.
LOCAL = "[A-Za-z0-9._%+-]"
CERTAIN = [
    Kind("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda f: f.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)){3}$")),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", lambda f: _digit_count(13, 19)(f) & luhn(f)),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _digit_count(9, 15), hint=r"\+[0-9]"),
]
#: Kinds whose pattern or checksum alone says too little; context words decide.
LIKELY = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", iban_holds, 0.6,
         r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)\b", r"[A-Z]{2}[0-9]{2}"),
    Kind("national_phone", r"(?<![0-9A-Za-z+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])", None, 0.3,
         r"(?i)\b(?:phone|call|tel|mobile|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b", r"[0-9]{3}[ .-][0-9]{4}"),
    Kind("social_security", r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])", None, 0.3,
         r"(?i)\b(?:ssn|social security)\b", r"[0-9]{3}-[0-9]{2}-"),
]
#: Words that mark a number as an example or an identifier of something else.
AGAINST = r"(?i)\b(?:isbn|order|version|part|serial|sku|invoice)\b"


def find_spans(text: Column, kind: Kind) -> Column:
    """All spans of one kind in a text, from left to right; empty for null.

    A text is cut at the matches; the lengths of the pieces and matches give the
    positions.  Context is what stands in the CONTEXT characters before a span,
    earlier spans included, so that one word can introduce a list of numbers.
    """
    pieces, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,end:int,before:string>>")
    state = lambda at, tail, recent, spans: F.named_struct(F.lit("at"), at, F.lit("tail"), tail, F.lit("recent"), recent, F.lit("spans"), spans)
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT)) if kind.context else F.lit("")

    def add(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["piece"])
        end = start + F.length(pair["found"])
        span = F.named_struct(F.lit("start"), start, F.lit("end"), end, F.lit("before"), last(s["tail"], pair["piece"]))
        tail = last(s["tail"], pair["piece"], pair["found"])
        # Appending copies the list, so spans gather in a short one first.
        full = F.size(s["recent"]) >= 256
        more = state(end, tail, F.concat(F.when(full, none).otherwise(s["recent"]), F.array(span)),
                     F.when(full, F.concat(s["spans"], s["recent"])).otherwise(s["spans"]))
        holds = kind.holds(pair["found"]) if kind.holds else F.lit(True)
        return F.when(holds, more).otherwise(state(end, tail, s["recent"], s["spans"]))

    pairs = F.zip_with(F.slice(pieces, 1, F.size(found)), found, lambda p, f: F.named_struct(F.lit("piece"), p, F.lit("found"), f))
    spans = F.aggregate(pairs, state(F.lit(0), F.lit(""), none, none), add, lambda s: F.concat(s["spans"], s["recent"]))
    score = lambda s: F.lit(kind.score)
    if kind.context:
        score = lambda s: (F.lit(kind.score) + F.when(s["before"].rlike(kind.context), 0.4).otherwise(0.0)
                           - F.when(s["before"].rlike(AGAINST), 0.4).otherwise(0.0))
    scored = F.transform(spans, lambda s: F.named_struct(F.lit("kind"), F.lit(kind.name), F.lit("start"), s["start"], F.lit("end"), s["end"],
                                                         F.lit("score"), score(s)))
    if kind.context:
        scored = F.filter(scored, lambda s: s["score"] >= LEAST_SCORE)
    none = F.array().cast(SPANS)
    return F.when(text.rlike(kind.hint), scored.cast(SPANS)).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds ``spans``: personal data in the text, by kind (CERTAIN, then LIKELY) and then by start.

    Spans of one kind don't overlap, those of different kinds may.  Null and
    empty texts have none.  A column already named ``spans`` is replaced.
    """
    kinds = [*CERTAIN, *LIKELY]
    found = docs.withColumns({f"_{k.name}": find_spans(F.col(f"`{text}`"), k) for k in kinds})
    return found.withColumn(spans, F.concat(*[f"_{k.name}" for k in kinds])).drop(*[f"_{k.name}" for k in kinds])


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first in the list of starts counts."""
    start = F.named_struct(F.lit("at"), F.lit(0), F.lit("text"), F.lit(""))
    ordered = F.array_sort(F.transform(spans, lambda s: F.named_struct(F.lit("start"), s["start"], F.lit("end"), s["end"], F.lit("kind"), s["kind"])))

    def add(state: Column, s: Column) -> Column:
        kept = F.concat(state["text"], F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.when(s["start"] < state["at"], state).otherwise(F.named_struct(F.lit("at"), s["end"], F.lit("text"), kept))

    return F.aggregate(ordered, start, add, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))
