"""Preference pairs against a plain version; all chat turns are made up for the test."""

import random

import pytest

from wayfarer.llm import preferences
from wayfarer.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn int, role string, text string, said string, piece int"


def plain_pair(rows):
    """Prompt, completions and what the assistant says in each, from (side, turn, role, text) rows."""
    key = lambda t: tuple((x is not None, x) for x in t)
    order = lambda t: (t[0] is None, key(t))
    sides = {s: sorted({r[1:] for r in rows if r[0] == s}, key=order) for s in ("chosen", "rejected")}
    same = 0
    while same < min(map(len, sides.values())) and sides["chosen"][same] == sides["rejected"][same]:
        same += 1
    render = lambda turns: "".join(f"<|{role or ''}|>\n{text or ''}<|end|>\n" for _, role, text in turns)
    said = lambda turns: [f"{text or ''}<|end|>\n" for _, role, text in turns if role == "assistant"]
    return (render(sides["chosen"][:same]), *[f(sides[s][same:]) for s in sides for f in (render, said)])


def test_pairs_match_a_plain_version(spark):
    rng = random.Random(5)
    rows = []
    for pair in [*range(120), None]:
        talk = [(i, rng.choice(["user", "assistant"]), f"line {i} ü") for i in range(rng.randint(0, 7))]
        for side in ("chosen", "rejected"):
            own = talk[:rng.randint(0, len(talk))] if rng.random() < 0.3 else list(talk)
            own += [(rng.choice([None, 3, 7, 8]), rng.choice(["user", "assistant", None]), rng.choice(["a", "b", "", None]))
                    for _ in range(rng.randint(0, 3))]
            rows += [(pair, side, *t) for t in own + own[:1]]
    rows += [(500, "chosen", 0, "assistant", "only side"), (501, "other", 0, "user", "no side")]
    turns = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(4)
    spans = lambda text, loss: [text[s.start:s.start + s.length] for s in loss]
    got = {}
    for r in sorted(format_preferences(turns).collect(), key=lambda r: (r.piece is None, r.piece)):
        new = (r.prompt, r.chosen, spans(r.chosen, r.chosen_loss), r.rejected, spans(r.rejected, r.rejected_loss))
        got[r.pair_id] = tuple(a + b for a, b in zip(got[r.pair_id], new)) if r.pair_id in got else new
    pairs = {r[0] for r in rows if r[1] != "other"}
    assert got == {p: plain_pair([r[1:] for r in rows if r[0] == p]) for p in pairs}
    assert format_preferences(turns.limit(0)).count() == 0


@pytest.mark.parametrize("turns, pieces", [(10, 1), (25, 3)])
def test_long_conversations_take_several_rows(spark, monkeypatch, turns, pieces):
    monkeypatch.setattr(preferences, "PIECE_TURNS", 10)
    rows = [(1, side, i, "assistant", f"t{i}" if i < 5 else f"{side}{i}") for i in range(turns) for side in ("chosen", "rejected")]
    got = format_preferences(spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string")).orderBy("piece")
    assert [r.piece for r in got.collect()] == list(range(pieces))
    assert "".join(r.chosen for r in got.collect()) == "".join(f"<|assistant|>\nchosen{i}<|end|>\n" for i in range(5, turns))
