"""Chat examples read back and compared with the turns they were made from.

All turns here are made up for the tests.
"""

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import chats

PICK = random.Random(9)
ODD_TEXTS = ["", None, "</turn>\n", r"<\turn user>", r"<\\/turn>", "<turn assistant>\nhello", "<<turn", "\\", "a\nb\n", "$1 \\1", "é😀<"]
COLUMNS = "conv_id long, turn long, role string, text string, prompt int, example string"


def conversation(spark, turns):
    return spark.createDataFrame([(c, t, r, x, 1, "e") for c, t, r, x in turns], COLUMNS)


def test_examples_have_all_turns_before_and_one_reply(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 3, "user", "bye"),
             (1, 4, "assistant", "see you"), (1, 5, "user", "?"), (2, 0, "user", "alone")]
    examples = chats.format_examples(conversation(spark, turns))
    found = {(r.conv_id, r.example): (r.context, r.reply) for r in chats.with_context(examples).collect()}
    start = "<turn system>\nbe kind</turn>\n<turn user>\nhi</turn>\n<turn assistant>\n"
    assert found == {(1, 0): (start, "hello"),
                     (1, 1): (start + "hello</turn>\n<turn user>\nbye</turn>\n<turn assistant>\n", "see you")}
    assert examples.where("reply is null").count() == 2


def test_prompts_hold_the_whole_conversation_so_far(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "assistant", "there")]
    start = "<turn user>\nhi</turn>\n<turn assistant>\n"
    found = chats.format_examples(conversation(spark, turns)).orderBy("example").collect()
    assert [(r.prompt, r.reply) for r in found] == [
        (start, "hello"), (start + "hello</turn>\n<turn assistant>\n", "there"),
        (start + "hello</turn>\n<turn assistant>\nthere</turn>\n", None)]


def test_everything_can_be_read_back(spark):
    turns = []
    for number in [None, *range(60)]:
        roles = PICK.choices(["user", "assistant", "assistant", "tool <x>\n", None], k=PICK.randint(1, 9))
        turns += [(number, at, role, "".join(t or "" for t in PICK.choices(ODD_TEXTS, k=2)) if at else PICK.choice(ODD_TEXTS))
                  for at, role in enumerate(roles)]
    PICK.shuffle(turns)
    found = {r.conv_id: r for r in chats.digest_examples(chats.format_examples(conversation(spark, turns))).collect()}
    assert len(found) == 61
    for number, row in found.items():
        own = [(r or "", x or "") for _, _, r, x in sorted((t for t in turns if t[0] == number), key=lambda t: t[1])]
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        trained = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
        assert row.formatted_chars >= sum(len(text) for _, text in own)


def test_repeated_turns_stay_and_null_turns_come_first(spark):
    turns = [(1, 0, "user", "b"), (1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "user", "first"), (1, 1, "assistant", "x")]
    row = chats.digest_examples(chats.format_examples(conversation(spark, turns))).first()
    said = "user\nfirst\nuser\na\nuser\nb\nuser\nb\nassistant\nx\n"
    assert (row.n_turns, row.turns_sha256) == (5, hashlib.sha256(said.encode()).hexdigest())


def test_examples_grow_with_the_conversation_and_not_its_square(spark):
    turns = [(1, at, ("user", "assistant")[at % 2], "word " * 20) for at in range(2000)]
    examples = chats.format_examples(conversation(spark, turns))
    # Every example has its whole context; the formatted conversation has each turn once.
    contexts = sum(number * (120 + 125) + 120 + 17 for number in range(1000)) + 1000 * (120 + 125)
    assert examples.selectExpr("sum(length(prompt) + length(coalesce(reply, '')))").first()[0] == contexts + 1000 * 100
    row = chats.digest_examples(examples).first()
    assert (row.loss_chars, row.formatted_chars) == (1000 * 100, 1000 * (120 + 125))


def test_empty_table(spark):
    assert chats.digest_examples(chats.format_examples(conversation(spark, []))).count() == 0


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(st.text(alphabet="<\\/turn>$\n", max_size=30), min_size=90, max_size=90))
def test_escaping_is_undone(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).withColumn("escaped", chats.escape("text"))
    for row in rows.withColumn("back", chats.unescape("escaped")).collect():
        assert row.back == row.text
        assert "<turn" not in row.escaped and "</turn" not in row.escaped
