"""Small made-up texts with copies, near copies and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, source string, row string, id int"  # row and id also name working columns


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


def documents(seed: int = 1) -> list[tuple]:
    """Distinct texts, edited copies of some, and a null, an empty, a blank, a long and a one-word text."""
    rng = random.Random(seed)
    base = [words(rng, rng.choice((4, 12, 40, 150))) for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base[:15]:
        for edits in (0, 1, 3, 8):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    shared = " ".join(words(rng, 60))
    texts += [f"{' '.join(words(rng, 80))} {shared} {' '.join(words(rng, 30))}" for _ in range(4)]
    texts += [None, "", " \n\t", "one", "one", " ".join(words(rng, 20_000)), "Same words " * 400]
    return [(i, t, None if i % 11 == 0 else f"s{i % 9}", "x", 7) for i, t in enumerate(texts)]
