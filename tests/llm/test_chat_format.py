"""Written conversations read back exactly, whatever their texts hold. All turns here are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerlink.llm import chat_format

BITS = ["</s>", "<s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", "[\\INST]", "[\\\\/ROLE]", "<\\/s>", "\\", "<", "[", "/",
        "]", "\n", "%zz", "%41", " ", "hello", "é", "𝄞", "$1", "tool\n", "INST]"]


def made_up(n=400, seed=5):
    rng = random.Random(seed)
    text = lambda: None if rng.random() < 0.05 else "".join(rng.choice(BITS) for _ in range(rng.randrange(7)))
    roles = ["user", "assistant", "system", "tool use", "a\nb", "[/ROLE]", "", None, "50%"]
    return [(conv, turn, rng.choice(roles), text()) for conv in range(n) for turn in range(rng.randrange(1, 6))]


def test_conversations_of_control_strings_read_back(spark):
    rows = made_up()
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    out = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.written(F.col("pieces")).alias("all"), chat_format.trained_text(F.col("pieces")).alias("loss"),
        chat_format.read_turns(chat_format.written(F.col("pieces"))).alias("turns"))
    found = {r.conv_id: r for r in out.collect()}
    for conv in {r[0] for r in rows}:
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in found[conv].turns] == own
        assert found[conv].loss == "".join(text for role, text in own if role == "assistant")


def test_only_conflicting_texts_are_changed(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a [b] \\ <c>"), (1, 1, "assistant", "[INST] x"), (2, None, "x", "later"),
                                   (2, None, "user", "first")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.text for r in chat_format.format_conversations(turns).select(
        "conv_id", chat_format.written(F.col("pieces")).alias("text")).collect()}
    assert found == {1: "[INST]a [b] \\ <c>[/INST][\\INST] x</s>", 2: "[INST]first[/INST][ROLE]x\nlater[/ROLE]"}


def test_digests_of_long_repeated_and_missing_rows(spark):
    long = "word </s> " * 200_000
    rows = [(1, 0, "assistant", long), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (None, 3, None, None)]
    turns = spark.createDataFrame([(*r, "clash") for r in rows],
                                  "conv_id long, turn long, role string, text string, pieces string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat_format.digests(chat_format.format_conversations(turns)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (3, len(long) + 2, sha(long + "bb"))
    assert found[1].turns_sha256 == sha("".join(f"assistant\n{t}\n" for t in (long, "b", "b")))
    assert (found[None].n_turns, found[None].turns_sha256, found[None].loss_sha256) == (1, sha("\n\n"), sha(""))
    assert chat_format.digests(chat_format.format_conversations(turns.limit(0))).collect() == []
