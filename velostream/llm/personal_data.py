"""Find and redact personal data: patterns propose spans, validators confirm, context adjusts the score.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and phone numbers count wherever they are
well formed. Bank accounts need a right mod-97 check, and national numbers, which look like any
other numbers, count only if a word near them says what they are. All of it is Spark expressions.

The patterns take each run of characters once and never step back into it, so that even a very
long text of digits or letters is read in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.tables import read_table

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4
MIN_SCORE = 0.5
RUN = 256
LOCAL = r"[A-Za-z0-9._%+-]"


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    score: float
    context: str = ""  # a word in front of the span that raises its score
    hint: str = ""  # a text without this string has no such span


KINDS = (
    Kind("email", rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.8),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])", 0.8, r"card|credit|visa"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"phone|tel|call|mobile", hint="+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])", 0.8),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"ssn|social\s+security|national\s+id|tax\s+id"),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _mod97(account: Column) -> Column:
    """Whether a bank account number, its first four characters moved to the end, leaves 1 modulo 97."""
    plain = F.translate(account, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        digit = F.when(sign < "A", F.ascii(sign) - 48).otherwise(F.ascii(sign) - 55)
        return (rest * F.when(digit > 9, 100).otherwise(10) + digit) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, sign: F.when(sign == "", rest).otherwise(step(rest, sign))) == 1


def _is_valid(kind: Kind, found: Column) -> Column:
    if kind.name == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    if kind.name == "card":
        return F.call_function("luhn_check", F.translate(found, " -", ""))
    if kind.name == "phone":
        return F.length(F.translate(found, "+ ().-", "")).between(10, 15)
    return _mod97(found) if kind.name == "iban" else F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sum of an array's numbers up to each of them.

    Arrays grow by copying, so the totals are made within runs of RUN numbers first, then over the runs.
    """
    def add(totals: Column, number: Column) -> Column:
        return F.concat(totals, F.array(F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0)) + number))

    none = F.array().cast("array<int>")
    runs = _bound(numbers, lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(RUN)), lambda at: F.aggregate(
        F.slice(all_, at, F.lit(RUN)), none, add)))

    def joined(runs: Column) -> Column:
        ends = F.aggregate(runs, none, lambda totals, run: add(totals, F.coalesce(F.try_element_at(run, F.lit(-1)), F.lit(0))))
        return F.flatten(F.zip_with(runs, ends, lambda run, end: F.transform(run, lambda x: x + end - F.element_at(run, -1))))

    return _bound(runs, joined)


def _spans(kind: Kind, text: Column, matches: Column) -> Column:
    """The confirmed spans of a kind: its number, start, end and score.

    The text between the matches gives their places, in code points.
    """
    items = F.zip_with(matches, F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches)),
                       lambda match, gap: F.struct(match.alias("match"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
                                                   (F.length(gap) + F.length(match)).alias("chars")))

    def place(items: Column) -> Column:
        return F.zip_with(items, running_totals(F.transform(items, lambda x: x["chars"])), lambda x, end: F.struct(
            (end - F.length(x["match"])).alias("start"), x["match"].alias("match"), x["before"].alias("before")))

    placed = _bound(items, place)

    def scored(x: Column) -> Column:
        near = x["before"].rlike(rf"(?i)\b(?:{kind.context})") if kind.context else F.lit(False)
        return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (x["start"] + F.length(x["match"])).alias("end"),
                        (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"))

    confirmed = F.transform(F.filter(placed, lambda x: _is_valid(kind, x["match"])), scored)
    return F.filter(confirmed, lambda x: x["score"] >= MIN_SCORE)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``spans`` to documents: an array of (start, kind, end, score) by start, then kind.

    ``kind`` is a place in KINDS and ``end`` is exclusive. Spans of a kind don't overlap, those of
    different kinds may. A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents
    for kind in KINDS:
        all_matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        if kind.hint:
            all_matches = F.when(text.contains(kind.hint), all_matches).otherwise(F.array().cast("array<string>"))
        found = found.withColumn(f"_{kind.name}", all_matches)
    none = F.array().cast("array<struct<start:int,kind:int,end:int,score:double>>")
    spans = [F.when(F.size(f"_{k.name}") > 0, _spans(k, text, F.col(f"_{k.name}"))).otherwise(none) for k in KINDS]
    return found.withColumn("spans", F.sort_array(F.concat(*spans))).drop(*(f"_{k.name}" for k in KINDS))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span, overlapping ones together, replaced by the name of its kind in brackets."""
    names = F.array(*(F.lit(f"[{k.name}]") for k in KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["out"])
                        .otherwise(F.concat(state["out"], between, F.get(names, span["kind"]))).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1))))


def _is_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def _listed(spans: Column) -> Column:
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    counts = [F.size(F.filter("spans", _is_kind(k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(BASE_KINDS)]
    base = F.filter("spans", lambda x: x["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
