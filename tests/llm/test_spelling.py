import random
import re
from collections import Counter

import pytest
from corpus import ODD_TEXTS, documents

from isobar.llm import spelling


def near(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(one) + 1 == len(other) and any(other[:i] + other[i + 1 :] == one for i in range(len(other)))


def expected(texts: list[str | None], times: int = 10) -> dict[str, tuple]:
    """Every two words compared."""
    lower = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
    counts = Counter(word.translate(lower) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    found = {}
    for word, n in counts.items():
        around = [other for other in counts if near(word, other)]
        best = min(around, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= times * n else None
        found[word] = [form, word, n, len(around), counts.get(form)]
    for word, row in found.items():
        while found[row[1]][0]:
            row[1] = found[row[1]][0]
    return {word: tuple(row) for word, row in found.items()}


def grouped(docs, **options) -> dict[str, tuple]:
    rows = spelling.spelling_groups(docs, **options).collect()
    found = {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in rows}
    assert len(found) == len(rows)
    return found


def edited(word: str, draw: random.Random) -> str:
    at = draw.randrange(len(word) + 1)
    return word[:at] + draw.choice(["", "a", "b", "ÿ"]) + word[at + draw.choice([0, 1]) :]


@pytest.mark.parametrize("tile, cells", [(256, 1 << 23), (3, 100)])
def test_same_groups_as_comparing_every_two_words(spark, monkeypatch, tile, cells):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "CELLS_AT_ONCE", cells)
    draw = random.Random(tile)
    words = ["".join(draw.choices("abcé", k=draw.randrange(6, 18))) for _ in range(12)] + ["aaaaaaaa", "abababababab"]
    texts = []
    for word in words:
        texts.append(f"{word} " * 450)
        for _ in range(12):
            once = edited(word, draw)
            texts.append(f"{once}, " * draw.choice([1, 2, 30, 45]) + f"{edited(once, draw)}; " * draw.choice([2, 3]))
    found = grouped(documents(spark, texts))
    assert found == expected(texts)
    assert any(row[0] not in (None, row[1]) for row in found.values())  # some roots are further off than the form


def test_odd_texts(spark):
    long = "y" * 20_000
    texts = [*ODD_TEXTS, ODD_TEXTS[4], f"{long}z {long}z {long} {long}", "ÀÉÎÕÜß× ÀÉÎÕÜß× àéîõüß÷ àéîõüß÷", "Strasse strasse STRASSE"]
    found = grouped(documents(spark, texts, word=texts, n=texts))
    assert found == expected(texts)
    assert found["x" * 50_000][2] == 2 and found[long][3] == 1 and found["strasse"][2] == 3
    assert grouped(documents(spark, [])) == {} == grouped(documents(spark, [None, "one"]))
