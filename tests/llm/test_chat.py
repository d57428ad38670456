"""Chat windows: round trip of every turn, one loss for each assistant text, and the token budget.  All turns are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewatch.llm import chat
from candlewatch.llm.jobs import WORD_BPE_FILE, tokenizer_file


def made_up_turns():
    rng = random.Random(6)
    bits = ["hello", "<|im_end|>", "<\\|", "<", "|", "\\", "\n", "<|im_start|>assistant ok", "é漢😀", " ", "$1", "12"]
    rows = []
    for conv in range(25):
        for turn in range(rng.choice([1, 2, 9, 60])):
            role = "system" if turn == 0 and conv % 2 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, " ".join(rng.choice(bits) for _ in range(rng.choice([0, 5, 30, 200])))))
    odd = [(90, 0, None, None), (90, 1, "a\nb<|", "x"), (91, 0, "assistant", ""), (None, 0, "user", "no id"), (92, None, "assistant", "z"), (93, 1, "user", "same"), (93, 1, "user", "same")]
    return rows + odd


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_can_be_read_back(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window int")
    windows = chat.format_windows(turns, window_tokens=400, history_tokens=60)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.conversation_digests(windows).collect()}
    want = {}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(text for role, text in own if role == "assistant")
        want[conv] = (len(own), digest("".join(f"{a}\n{b}\n" for a, b in own)), len(loss), digest(loss))
    assert got == want
    assert chat.conversation_digests(chat.format_windows(turns.limit(0))).count() == 0


def test_windows_keep_to_the_budget(spark):
    turns = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns.where("conv_id < 25"), window_tokens=1000, history_tokens=100)
    several = 0
    for row in windows.withColumn("windows", F.count("*").over(chat.Window.partitionBy("conv_id"))).collect():
        parts = row.text.split(chat.START)[1:]
        tokens = [len(re.findall(r"[^\W_]+|[^\w\s]|_", chat_text(p))) + 4 for p in parts]
        new = len(parts) - row.n_repeated
        assert sum(tokens) <= 1000 or new == 1
        if row.windows > 1 and row.conv_id % 2:
            several += 1
            assert parts[0].startswith("system\n")
    assert several


def test_full_windows_under_a_real_tokenizer(spark):
    """Made-up Chinese and English turns; the counts come from the tokenizer, which has the markers as tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_BPE_FILE))
    tokenizer.add_special_tokens([chat.START, chat.END])
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    rng = random.Random(9)
    rows = []
    for conv in range(6):
        for turn in range(120):
            text = "".join(rng.choice("天地玄黄宇宙洪荒日月盈昃") for _ in range(rng.randint(1, 40))) if conv % 2 else " ".join(rng.choice(["market", "of", "candles", "unusually"]) for _ in range(rng.randint(1, 40)))
            rows.append((conv, turn, "system" if turn == 0 and conv > 2 else ["user", "assistant"][turn % 2], text, count(text)))
    rows += [(9, turn, "user", "long " * 290, 290) for turn in range(3)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n long")
    windows = chat.format_windows(turns, 600, 60, tokens=F.col("n")).collect()
    last = {conv: max(w.window for w in windows if w.conv_id == conv) for conv in (*range(6), 9)}
    sizes = {(w.conv_id, w.window): count(w.text) for w in windows}
    assert max(sizes.values()) <= 600
    full = [size for (conv, window), size in sizes.items() if conv < 9 and window < last[conv]]
    assert len(full) > 20 and sum(full) / len(full) > 0.75 * 600
    assert last[9] == 3


def chat_text(part):
    body = part.partition("\n")[2].rpartition(chat.END)[0]
    return re.sub(r"<(\\*)\\\|", r"<\1|", body)
