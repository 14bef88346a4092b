"""Bring chat data of many layouts into one template, with a mask of what to learn.

The nested field paths of a JSON record are its fingerprint. It selects a
declarative mapping that says where roles and texts lie; a new layout needs one
more entry in ``LAYOUTS``. The template is reversible: control strings inside texts are escaped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Control strings of common templates, with the escapes before them.
CONTROL = r"(\\*(?:<\|im_start\|>|<\|im_end\|>|</?s>|\[/?INST\]))"


@dataclass(frozen=True)
class Layout:
    """``example`` has the fields of the layout. Either ``fields`` gives a role for each
    text field, or ``items`` names a list of turns with their ``role`` and ``text`` fields."""

    example: str
    fields: tuple[tuple[str, str], ...] = ()
    items: str = ""
    role: str = ""
    text: str = ""


LAYOUTS = {
    "prompt": Layout('{"prompt": "", "completion": ""}', (("user", "prompt"), ("assistant", "completion"))),
    "instruction": Layout('{"instruction": "", "output": ""}', (("user", "instruction"), ("assistant", "output"))),
    "system_instruction": Layout('{"system": "", "instruction": "", "output": ""}',
                                 (("system", "system"), ("user", "instruction"), ("assistant", "output"))),
    "messages": Layout('{"messages": [{"role": "", "content": ""}]}', items="messages", role="role", text="content"),
    "conversations": Layout('{"conversations": [{"from": "", "value": ""}]}', items="conversations", role="from", text="value"),
}
ROLES = {"human": "user", "gpt": "assistant"}


def fingerprint(record: Column) -> Column:
    """Hash of the field paths of a parsed JSON record; types and values don't count."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r"(?<=[ <])(?:[A-Z]+(?:\(\d+,\d+\))?)(?=[,>]|$)", ""))


def _turns(layout: Layout, record: Column) -> Column:
    """Role and text of each turn; missing ones are empty."""
    if layout.fields:
        return F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(
            F.try_variant_get(record, f"$.{field}", "string"), F.lit("")).alias("text")) for role, field in layout.fields])
    items = F.try_variant_get(record, f"$.{layout.items}", f"array<struct<`{layout.role}`: string, `{layout.text}`: string>>")
    role = lambda x: F.regexp_replace(F.coalesce(x[layout.role], F.lit("")), r"[\r\n]+", " ")
    named = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(items, lambda x: F.struct(F.coalesce(F.try_element_at(named, role(x)), role(x)).alias("role"),
                                                 F.coalesce(x[layout.text], F.lit("")).alias("text")))


def canonical_turns(records: DataFrame, payload: str = "payload") -> DataFrame:
    """``records`` with the ``layout`` found and its ``turns``; both null for broken JSON and unknown layouts."""
    parsed = records.withColumn("_record", F.try_parse_json(payload)).withColumn("_print", fingerprint(F.col("_record")))
    name, turns = F.lit(None).cast("string"), F.lit(None)
    for key, layout in LAYOUTS.items():
        same = F.col("_print") == fingerprint(F.parse_json(F.lit(layout.example)))
        name, turns = F.when(same, key).otherwise(name), F.when(same, _turns(layout, F.col("_record"))).otherwise(turns)
    return parsed.withColumns({"layout": name, "turns": turns}).drop("_record", "_print")


def escape(text: Column) -> Column:
    """Put a backslash before each control string."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def format_turns(records: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans``: start and length, in characters, of the assistant's texts in it."""
    parts = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), escape(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("learned")))
    tail = f"\n{END}\n"
    spans = F.aggregate("_parts", F.struct(F.lit(1).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans")), lambda a, p: F.struct(
            (a["at"] + F.length(p["head"]) + F.length(p["body"]) + len(tail)).alias("at"),
            F.when(p["learned"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))))
            ).otherwise(a["spans"]).alias("spans")), lambda a: a["spans"])
    return records.withColumn("_parts", parts).withColumns({
        "formatted": F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(tail))), ""),
        "loss_spans": spans}).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds."""
    turn = F.lit(r"(?s)\<\|im_start\|>([^\n]*)\n(.*?)\n<\|im_end\|>\n")
    roles, texts = (F.regexp_extract_all(formatted, turn, F.lit(k)) for k in (1, 2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(
        unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
