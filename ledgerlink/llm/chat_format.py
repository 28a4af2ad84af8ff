r"""Write conversations in a chat template from which a parser reads back exactly what went in.

A user's turn is written as ``[INST]text[/INST]``, an assistant's as ``text</s>``, and
any other as ``[ROLE]name``, a line break, the text and ``[/ROLE]``. A text can hold such
control strings itself. Each turn is therefore written as it is, parsed again and
compared with its source; if they differ, its control strings get a backslash
behind their first character (``[\INST]``), or one more than they have, which
the parser takes away again. No other text is changed.

Everything is built from Spark's own functions. Turns are written and checked
where they lie; conversations are put together by one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What the parser takes for a mark, and the same with any number of backslashes.
MARK = r"</?s>|\[/?(?:INST|ROLE)\]"
HIDDEN_MARK = r"([<\[])(\\*)(/?(?:s>|INST\]|ROLE\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, HIDDEN_MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, HIDDEN_MARK.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def write_turn(role: Column, text: Column) -> Column:
    """A turn as pieces of text, each with a flag whether a model is trained to produce it."""
    piece = lambda value, trained: F.struct(value.alias("text"), F.lit(trained).alias("trained"))
    return (F.when(role == "assistant", F.array(piece(text, True), piece(F.lit("</s>"), False)))
            .when(role == "user", F.array(piece(F.concat(F.lit("[INST]"), text, F.lit("[/INST]")), False)))
            .otherwise(F.array(piece(F.concat(F.lit("[ROLE]"), F.url_encode(role), F.lit("\n"), text, F.lit("[/ROLE]")),
                                     False))))


def written(pieces: Column) -> Column:
    """The text that the pieces make up."""
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def trained_text(pieces: Column) -> Column:
    """What a model is trained to produce, without escapes."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def read_turns(text: Column) -> Column:
    """Parse a written conversation: an array of (role, text). Text outside of any turn has a null role."""
    def turn(part: Column) -> Column:
        mark, held = part["mark"], part["held"]
        named = mark == "[/ROLE]"
        role = (F.when(mark == "[/INST]", F.lit("user")).when(mark == "</s>", F.lit("assistant"))
                .when(named, F.try_url_decode(F.substring_index(held, "\n", 1))))
        own = F.when(named, F.substr(held, F.instr(held, "\n") + 1)).otherwise(held)
        return F.struct(role.alias("role"), unescape(own).alias("text"))

    # Before each mark lies a text; those before opening marks, and the one behind the last mark, must be empty.
    parts = F.zip_with(F.regexp_extract_all(text, F.lit(MARK), F.lit(0)), F.split(text, MARK),
                       lambda mark, held: F.struct(mark.alias("mark"), held.alias("held")))
    closes = lambda part: F.coalesce(part["mark"].isin("[/INST]", "</s>", "[/ROLE]"), F.lit(False))
    return F.transform(F.filter(parts, lambda part: closes(part) | (part["held"] != "")), turn)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(conv_id, pieces): every conversation as it is written, in pieces with a flag for the training loss.

    Turns are ordered by ``turn_col``, null first; equal numbers by what is
    written, repeated rows included. A null role or text counts as empty, and
    rows without a conversation form one of their own. Other columns are ignored.
    """
    role, text = F.col("role"), F.col("text")
    source = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                          F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                          F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    same = read_turns(written(write_turn(role, text))) == F.array(F.struct(role, text))
    safe = source.withColumn("text", F.when(F.coalesce(same, F.lit(False)), text).otherwise(escape(text)))
    rows = safe.select("conv_id", F.struct("turn", write_turn(role, text).alias("pieces")).alias("row"))
    return rows.groupBy("conv_id").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("row")), lambda r: r["pieces"])).alias("pieces"))


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader of each written conversation gets back, as counts and digests.

    ``turns_sha256`` covers role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` what a model is trained to produce.
    """
    read = formatted.select("conv_id", read_turns(written(F.col("pieces"))).alias("turns"),
                            trained_text(F.col("pieces")).alias("loss"), F.length(written(F.col("pieces"))).alias("chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
