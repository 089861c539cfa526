"""Formatted conversations read back as they were; all texts are made up for these tests."""

import hashlib
import os
import random

import pytest

from vigil.llm import chat_format

SCHEMA = "chat long, n long, who string, said string, id string, part string"
PIECES = ["<", "[", "\\", "s>", "/s>", "<SYS>>", "<|im_end|>\n", "INST]", "/INST]", "</s>", "\n", "a word", "<s>", "é", "🙂"]


def made_up(sizes):
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "a\\n\nb", None]
    rows = [(c, i, "system" if i == 0 and c % 2 else rng.choice(roles), "".join(rng.choices(PIECES, k=rng.randint(0, 40))), "x", "y") for c, n in enumerate(sizes) for i in range(n)]
    rng.shuffle(rows)
    return rows


def formatted(df, budget, history, stretch=None):
    return chat_format.format_conversations(df, "chat", "n", "who", "said", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), budget, history, stretch)


def digests(rows):
    out = []
    for chat in sorted({r[0] for r in rows}):
        turns = sorted(((r[1] is None, r[1], r[2] or "", r[3] or "") for r in rows if r[0] == chat))
        learned = "".join(t for *_, role, t in turns if role == "assistant")
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        out.append((chat, len(turns), sha("".join(f"{role}\n{t}\n" for *_, role, t in turns)), len(learned), sha(learned)))
    return out


@pytest.mark.parametrize("budget, history, stretch", [(300, 60, 400), (300, 60, 3000), (4096, 512, None), (20, 5, 50)])
def test_windows_hold_every_turn_once(spark, budget, history, stretch):
    rows = made_up([1, 2, 200, 3, 301, 0, 7])
    rows += [(2, 1, "assistant", None, "x", "y"), rows[0], (3, None, "user", "last", "x", "y"), (4, 400, "assistant", "long " * 20_000, "x", "y")]
    windows = formatted(spark.createDataFrame(rows, SCHEMA).repartition(5), budget, history, stretch).persist()
    assert [tuple(r)[:5] for r in sorted(chat_format.read_back(windows).collect())] == digests(rows)
    for w in windows.collect():
        turns = list(chat_format.read_turns(w.text))
        new = [t for t in turns if t[2] >= w.repeated_chars]
        assert new and (w.n_tokens <= budget or len(new) == 1)
        assert [(s.start, s.length) for s in w.loss] == [t[2:] for t in new if t[0] == "assistant"]


def test_later_windows_repeat_the_system_turn_and_some_history(spark):
    rows = [(1, 0, "system", "be kind", "", "")] + [(1, i, "user" if i % 2 else "assistant", f"turn number {i}", "", "") for i in range(1, 60)]
    for stretch in (None, 200):
        windows = formatted(spark.createDataFrame(rows, SCHEMA), 120, 30, stretch).orderBy("stretch", "window").collect()
        assert len(windows) > 3
        for before, w in zip(windows, windows[1:]):
            turns = list(chat_format.read_turns(w.text))
            assert turns[0][:2] == ("system", "be kind")
            repeated = [t[1] for t in turns if t[2] < w.repeated_chars][1:]
            assert repeated and repeated == [t[1] for t in chat_format.read_turns(before.text)][-len(repeated) :]


def test_no_turns_give_no_windows(spark):
    assert formatted(spark.createDataFrame([], SCHEMA), 100, 10).collect() == []
