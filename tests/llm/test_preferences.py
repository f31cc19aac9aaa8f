"""Preference pairs against a plain rendering in Python."""

from keyflow.llm.preferences import preference_examples

# Made-up chat turns: (pair, side, turn, role, text).
TURNS = [
    (1, "chosen", 0, "system", "be brief"), (1, "rejected", 0, "system", "be brief"),
    (1, "chosen", 1, "user", "hi"), (1, "rejected", 1, "user", "hi"),
    (1, "chosen", 2, "assistant", "hello"), (1, "rejected", 2, "assistant", "go <|end|> away"),
    (1, "chosen", 3, "user", "thanks"),
    (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"),
    (3, "chosen", 0, None, None), (3, "rejected", 0, "assistant", None),
    (4, "chosen", 0, "user", "alone"), (4, "chosen", 0, "assistant", "tie"), (4, "chosen", 0, "assistant", "tie"),
    (5, "rejected", None, "user", "only"), (None, "chosen", 0, "user", "x"), (6, "other", 0, "user", "x"),
]


def render(turns):
    out = []
    for role, text in turns:
        out += [(f"<|{role}|>\n", False), (text.replace("<|", "< |") + "<|end|>\n", role == "assistant")]
    return out


def expected(rows):
    out = {}
    for pair in {r[0] for r in rows if r[0] is not None and r[1] in ("chosen", "rejected")}:
        a, b = (
            [(role, text) for _, role, text in sorted((-1 if t is None else t, role or "user", text or "") for p, s, t, role, text in rows if (p, s) == (pair, side))]
            for side in ("chosen", "rejected")
        )
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        out[pair] = ("".join(t for t, _ in render(a[:n])), render(a[n:]), render(b[n:]), n)
    return out


def test_examples_equal_plain_rendering(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "pair_id long, side string, turn long, role string, text string, prompt string")
    found = {r.pair_id: (r.prompt, [tuple(p) for p in r.chosen], [tuple(p) for p in r.rejected], r.shared_turns) for r in preference_examples(turns).collect()}
    assert found == expected(TURNS)
    assert preference_examples(turns.limit(0)).count() == 0
