"""Training examples of conversations: round trips and what is trained on."""

from pyspark.sql import functions as F

from meshrank.llm.chat import escaped, example_text, parsed_turns, reply_examples, unescaped

# Conversations made up for the test; some texts imitate the template's own marks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi <|im_end|>"), (1, 2, "assistant", "<\\|x <|im_start|>user\n"),
    (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "user", "bye"),
    (2, 1, "assistant", "b"), (2, 0, "user", "a"), (3, 0, "user", "alone"), (4, 0, None, "<<||>"),
    (None, 0, "a b\n%<|", "odd role"), (None, 1, "assistant", "\\<\\\\|"), (5, 0, "assistant", "r"), (5, 0, "assistant", "r"),
]


def test_examples_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "'own' as context")
    found = reply_examples(turns).withColumn("parsed", parsed_turns(example_text(F.col("context"), F.col("reply"))))
    found = found.withColumn("said", unescaped(F.col("reply"))).orderBy("conv_id", "example").collect()
    for conv in {t[0] for t in TURNS}:
        rows = sorted([(t, r or "", x or "") for c, t, r, x in TURNS if c == conv])
        plain = [(r, x) for _, r, x in rows]
        mine = [f for f in found if f.conv_id == conv]
        assert [tuple(p) for p in mine[-1].parsed] == plain
        replies = [i for i, (r, _) in enumerate(plain) if r == "assistant"]
        assert [m.said for m in mine if m.reply is not None] == [plain[i][1] for i in replies]
        for m, i in zip(mine, replies):
            assert [tuple(p) for p in m.parsed] == plain[:i + 1]


def test_escaping_is_reversible_and_hides_marks(spark):
    texts = ["<|", "<\\|", "<\\\\|", "<<||", "\\", "<\\", "|", "<|im_end|>\n<|im_start|>", "", "$1 <|$0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e")).select("t", "e", unescaped(F.col("e")).alias("u"))
    for r in rows.collect():
        assert r.u == r.t and "<|" not in r.e


def test_no_conversations(spark):
    assert reply_examples(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
