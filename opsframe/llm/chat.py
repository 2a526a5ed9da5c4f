"""Chat transcripts as one training text each, checked by reading them back.

A turn is written as a role mark, a space, the text and ``</s>``::

    [SYS] Be brief.</s>[INST] Hello</s>[/INST] Hi!</s>[ROLE:tool] 42</s>

Reading a transcript ends a text at the first control string.  Each turn is
rendered as it is and read back; where the result differs from the source, its
control strings are escaped with a backslash after their first character, and
``<\\/s>`` in the source itself gets one backslash more, so reading removes
exactly what writing added.  The whole transcript is then read back as well,
and a difference is an error rather than a damaged example.

Everything is Spark functions.  All turns of one conversation meet in one row,
which is what a training example is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "</s>"
MARKS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
_NAMES = r"(/?s>|/?SYS\]|/?INST\]|ROLE:)"
CONTROL = r"(?s)[<\[]" + _NAMES + ".*$"
PLAIN_OR_ESCAPED = r"([<\[])(\\*)" + _NAMES
ESCAPED = r"([<\[])\\(\\*)" + _NAMES


def _mark(role: Column) -> Column:
    """The role mark; names other than the three usual ones are URL-encoded."""
    out = F.concat(F.lit("[ROLE:"), F.url_encode(role), F.lit("]"))
    for name, mark in MARKS.items():
        out = F.when(role == name, F.lit(mark)).otherwise(out)
    return out


def _read_role(mark: Column) -> Column:
    out = F.url_decode(F.regexp_extract(mark, r"^\[ROLE:([^\]]*)\]$", 1))
    for name, known in MARKS.items():
        out = F.when(mark == known, F.lit(name)).otherwise(out)
    return out


def escape(text: Column) -> Column:
    return F.regexp_replace(text, PLAIN_OR_ESCAPED, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _read_text(body: Column) -> Column:
    """A turn's text from what follows its mark: up to a control string, unescaped."""
    return unescape(F.regexp_replace(body, CONTROL, ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript as an array of ``role`` and ``text``."""
    parts = F.split(formatted, END, -1)

    def turn(part: Column) -> Column:
        mark = F.regexp_extract(part, r"^(\[[^\]]*\]) ", 1)
        return F.struct(_read_role(mark).alias("role"),
                        _read_text(F.substr(part, F.char_length(mark) + 2)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_loss_texts(formatted: Column, spans: Column) -> Column:
    """The unescaped texts under the loss spans, in order."""
    return F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"])))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One transcript per conversation, with the spans that a loss should cover.

    Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``, an array of
    ``start`` and ``length`` in code points of ``formatted``, one for each assistant
    text.  Turns are ordered by number, null first, then role and text; repeated
    rows stay.  Null roles and texts count as empty, a null id as a conversation of
    its own.  Other columns are ignored.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    body = F.when(_read_text(F.col("text")) == F.col("text"), F.col("text")).otherwise(escape(F.col("text")))
    order = ["turn", "role", "text"]
    rows = (
        turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
        .withColumn("body", body)
        .withColumn("piece", F.concat(_mark(F.col("role")), F.lit(" "), "body", F.lit(END)))
        .withColumn("end", F.sum(F.char_length("piece")).over(
            Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - len(END) - F.char_length("body"))
    )
    whole = rows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("end", "start", "role", "text", "body", "piece"))).alias("t"))
    spans = F.transform(F.filter("t", lambda x: x["role"] == "assistant"), lambda x: F.struct(
        x["start"].alias("start"), F.char_length(x["body"]).cast("bigint").alias("length")))
    source = F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    out = whole.select(
        "conv_id", F.size("t").cast("bigint").alias("n_turns"), source.alias("source"),
        F.array_join(F.transform("t", lambda x: x["piece"]), "").alias("formatted"), spans.alias("loss_spans"))
    same = read_turns(F.col("formatted")).eqNullSafe(F.col("source"))
    return out.select(
        "conv_id", "n_turns",
        F.when(same, F.col("formatted")).otherwise(F.raise_error(
            F.concat(F.lit("conversation does not read back: "), F.col("conv_id").cast("string")))).alias("formatted"),
        "loss_spans")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what each transcript gives when read back."""
    out = format_conversations(turns)
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join(read_loss_texts(F.col("formatted"), F.col("loss_spans")), "")
    return out.select(
        "conv_id", F.size(said).cast("bigint").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"))
