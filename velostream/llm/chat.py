"""Chat data of any known layout as training text with a loss mask.

The layout of a table is told by a fingerprint: a hash over the paths of its nested fields. It
selects a declarative mapping to canonical turns (conv_id, turn, role, text). A template then
marks the turns; control strings inside the texts are escaped so that no text can open or close a
turn, and the escape can be undone exactly. All of it is Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostream.llm.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common chat templates, without their first character.
CONTROL_TAILS = ("|im_start|>", "|im_end|>", "|endoftext|>", "|system|>", "|user|>", "|assistant|>", "s>", "/s>",
                 "<SYS>>", "</SYS>>", "INST]", "/INST]")
ESCAPE = "␛"
_TAILS = "|".join(r"\Q" + tail + r"\E" for tail in CONTROL_TAILS)


def field_paths(schema: T.DataType, at: str = "") -> list[str]:
    """The paths of all leaves of a schema, array elements marked by []."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, at + "[]")
    if isinstance(schema, T.StructType):
        return sorted(path for f in schema.fields for path in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name))
    return [at]


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _from_messages(role: str, text: str, column: str) -> Callable[[DataFrame], DataFrame]:
    def mapping(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col("id").alias("conv_id"), F.posexplode(column).alias("turn", "message"))
                .select("conv_id", F.col("turn").cast("long").alias("turn"), F.col(f"message.{role}").alias("role"),
                        F.col(f"message.{text}").alias("text")))
    return mapping


def _from_fields(**roles: tuple[str, ...]) -> Callable[[DataFrame], DataFrame]:
    """Each role's text is made of fields, joined by an empty line; roles without text have no turn."""
    def mapping(rows: DataFrame) -> DataFrame:
        turns = F.array(*(F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *(
            F.when(F.col(x) != "", F.col(x)) for x in fields)).alias("text")) for role, fields in roles.items()))
        return (rows.select(F.col("id").alias("conv_id"), F.posexplode(F.filter(turns, lambda t: t["text"] != "")).alias("turn", "t"))
                .select("conv_id", F.col("turn").cast("long").alias("turn"), "t.role", "t.text"))
    return mapping


def _as_it_is(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")


# Known layouts: the field paths that tell them, and how they become turns.
LAYOUTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    fingerprint(["conv_id", "turn", "role", "text"]): _as_it_is,
    fingerprint(["id", "messages[].role", "messages[].content"]): _from_messages("role", "content", "messages"),
    fingerprint(["id", "conversations[].from", "conversations[].value"]): _from_messages("from", "value", "conversations"),
    fingerprint(["id", "prompt", "response"]): _from_fields(user=("prompt",), assistant=("response",)),
    fingerprint(["id", "instruction", "input", "output"]): _from_fields(user=("instruction", "input"), assistant=("output",)),
    fingerprint(["id", "system", "prompt", "response"]): _from_fields(
        system=("system",), user=("prompt",), assistant=("response",)),
}


def canonical_turns(rows: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of a table in any layout of LAYOUTS.

    Columns beyond those of a layout are left out; where several layouts fit, the one with most
    fields counts. A table that fits none is refused.
    """
    paths = field_paths(rows.schema)
    if (known := fingerprint(paths)) in LAYOUTS:
        return LAYOUTS[known](rows)
    tops = {path: path.split(".")[0].split("[")[0] for path in paths}
    wanted = ({"conv_id", "turn", "role", "text"}, {"id", "messages"}, {"id", "conversations"},
              {"id", "system", "prompt", "response"}, {"id", "instruction", "input", "output"}, {"id", "prompt", "response"})
    for columns in wanted:
        if (known := fingerprint([p for p in paths if tops[p] in columns])) in LAYOUTS:
            return LAYOUTS[known](rows.select(*columns))
    raise ValueError(f"no mapping for a layout with the fields {', '.join(paths)}")


def escaped(text: Column) -> Column:
    """Part each control string by the escape sign; the sign itself is doubled."""
    return F.regexp_replace(F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2)), rf"([<\[])({_TAILS})", f"$1{ESCAPE}$2")


def unescaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, rf"([<\[]){ESCAPE}({_TAILS})", "$1$2"), F.lit(ESCAPE * 2), F.lit(ESCAPE))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """conv_id, ``formatted`` and ``loss_mask`` for canonical turns.

    A conversation's rows stand by turn, those without a turn first and equal turns by role and
    text; repeated rows are turns of their own. A null text or role is empty. The mask lists the
    start and length, in code points, of each text of ``learned_role``.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(" "))
    texts = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    grouped = texts.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def mark(state: Column, t: Column) -> Column:
        begins, length = state["at"] + len(TURN_START) + F.length(t["role"]) + 1, F.length(t["text"])
        span = F.array(F.struct(begins.alias("start"), length.alias("length")))
        return F.struct((begins + length + len(TURN_END)).alias("at"),
                        F.when(t["role"] == learned_role, F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    return grouped.select("conv_id", formatted.alias("formatted"),
                          F.aggregate("turns", start, mark, lambda state: state["mask"]).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, back as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"\Q" + TURN_END + r"\E", -1), lambda part: part.startswith(TURN_START))
    headless = F.transform(parts, lambda part: F.substr(part, F.lit(len(TURN_START) + 1)))
    return F.transform(headless, lambda part: F.struct(
        unescaped(F.substring_index(part, "\n", 1)).alias("role"),
        unescaped(F.substr(part, F.length(F.substring_index(part, "\n", 1)) + 2)).alias("text")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the training text of each."""
    formatted = format_conversations(canonical_turns(rows))
    learned = F.array_join(F.transform("loss_mask", lambda m: unescaped(
        F.substr("formatted", m["start"] + 1, m["length"]))), "")
    read = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), learned.alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the training text of each conversation holds."""
    return conversation_digests(read_table(spark, tables_dir, "conversations"))
