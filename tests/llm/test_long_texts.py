"""Long and repetitive texts, and tiles and words against plain versions. All texts and addresses are made up."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import decontamination, personal_data


def plain_tiles(item, text, width=decontamination.TILE_WORDS):
    """Mark the longest common run of unmarked words again and again."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (width - 1, 0, 0)
        for j in range(len(text)):
            for i in reversed(range(len(item))):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < width:
            return tiles
        tiles.append(n)
        item[i:i + n] = text[j:j + n] = [None] * n


@pytest.mark.parametrize("piece", [7, 2_000_000])
def test_tiles_match_a_plain_search(monkeypatch, piece):
    monkeypatch.setattr(decontamination, "PIECE_SEEDS", piece)
    pick = random.Random(3)
    for letters in ("a", "ab", "abc", "abcdefgh"):
        for _ in range(12):
            item, text = (pick.choices(letters, k=pick.randint(5, 30)) for _ in range(2))
            text = text + item[len(item) // 2:] + item[:len(item) // 2]
            tiles = plain_tiles(item, text)
            found = decontamination.Passages([1], [" ".join(item)]).leaks(pa.array([None, " ".join(text), "x"]))
            expected = [{"item_id": 1, "coverage": sum(tiles) / len(item), "tiles": len(tiles), "longest": max(tiles)}
                        ] if sum(tiles) >= decontamination.MIN_COVERAGE * len(item) else []
            assert found == [[], expected, []]


def test_one_word_repeated_in_text_and_item():
    start = time.monotonic()
    passages = decontamination.Passages([7], ["same " * 200])
    assert passages.leaks(pa.array(["same " * 150_000])) == [[{"item_id": 7, "coverage": 1.0, "tiles": 1, "longest": 200}]]
    assert time.monotonic() - start < 30


def test_words_outside_protected_values():
    pick = random.Random(5)
    for _ in range(200):
        text = "".join(pick.choices("ab .", k=60))
        spans = sorted((s, 0, s + pick.randint(1, 15)) for s in pick.sample(range(60), 5))
        words = [m.span() for m in personal_data._WORD.finditer(text)]
        free = [(a, b) for a, b in words if not any(s < b and a < e for s, _, e in spans)]
        assert [m.span() for m in personal_data._free_words(text, spans)] == free


def test_many_addresses_in_one_text():
    text = " ".join(f"name{k} user{k}@mail.example.com" for k in range(30_000))
    start = time.monotonic()
    spans = personal_data.all_spans(text, [frozenset({"name17"})])
    assert len(spans) == 30_001 and np.diff([s[0] for s in spans]).min() > 0
    assert time.monotonic() - start < 15
