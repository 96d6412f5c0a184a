"""Role repair against every possible repair. All chat turns are made up for the test."""

import itertools
import random

from rollbook.llm.chat_repair import ROLES, RepairOptions, rendered_chats

LEGAL = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
COST = RepairOptions()


def cheapest(roles):
    best = float("inf")
    for chosen in itertools.product(ROLES, repeat=len(roles)):
        cost, last = sum(COST.relabel for a, b in zip(roles, chosen) if a != b), None
        for role in chosen:
            if role in LEGAL[last]:
                pass
            elif role == last:
                cost += COST.merge
            elif any(role in LEGAL[x] for x in LEGAL[last] if x != "system"):
                cost += COST.insert
            else:
                cost = float("inf")
            last = role
        best = min(best, cost)
    return best


def turns_of(text):
    return [t.split("\n", 1) for t in text.replace("<|im_end|>\n", "").split("<|im_start|>")[1:]]


def cost_of(roles, text):
    """What the rendering costs: each observed turn's text names its place."""
    cost, place = 0, {}
    for role, body in turns_of(text):
        lines = [x for x in body.split("\n") if x]
        cost += COST.insert if not lines else COST.merge * (len(lines) - 1)
        place |= {int(x[1:]): role for x in lines}
    return cost + sum(COST.relabel for i, r in enumerate(roles) if place[i] != r)


def test_repairs_are_legal_and_cheapest_in_blocks_of_any_size(spark):
    rng = random.Random(4)
    chats = [[rng.choice([*ROLES, "tool"]) for _ in range(rng.randrange(1, 7))] for _ in range(60)]
    rows = [(c, i, r, f"t{i}", 0) for c, roles in enumerate(chats) for i, r in enumerate(roles)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    for size in (512, 2):
        parts = sorted(rendered_chats(df, RepairOptions(block_turns=size)).collect())
        for c, roles in enumerate(chats):
            text = "".join(p.text for p in parts if p.conv_id == c)
            last = None
            for role, _ in turns_of(text):
                assert role in LEGAL[last]
                last = role
            assert cost_of(roles, text) == cheapest(roles)
            assert text.count("<|im_end|>") == text.count("<|im_start|>")


def test_parts_go_by_turns_not_by_their_numbers(spark):
    rows = [(1, None), (1, 0), (1, 700), (1, 10**12), (2, -5), (2, 3)] + [(3, 7 * i) for i in range(2000)] + [(None, i * 600) for i in range(4)]
    chats = [(c, t, "user", "x" * 9 if c != 2 else "y" * 3_000_000) for c, t in rows]
    df = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string")
    parts = {}
    for r in rendered_chats(df).collect():
        parts.setdefault(r.conv_id, []).append((r.part, r.n_turns, len(r.text)))
    assert [(p, n) for p, n, _ in parts[1] + parts[2] + parts[None]] == [(0, 4), (0, 2), (0, 4)]
    assert parts[2][0][2] > 6_000_000
    assert sorted(p for p, _, _ in parts[3]) == [0, 1, 2, 3] and sum(n for _, n, _ in parts[3]) == 2000
    assert max(n for _, n, _ in parts[3]) < 1024


def test_odd_rows(spark):
    rows = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "Assistant ", None), (None, None, None, "x"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.text, r.n_turns, r.n_repaired) for r in rendered_chats(df).collect()}
    assert got[1] == ("<|im_start|>user\nhi <\\|im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n", 2, 0)
    assert got[2] == ("<|im_start|>user\na\na<|im_end|>\n", 2, 1)
    assert got[None][0] in {f"<|im_start|>{r}\nx<|im_end|>\n" for r in ("system", "user")}
    assert rendered_chats(df.limit(0)).collect() == []
