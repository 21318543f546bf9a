import random
import re

import pyarrow as pa

from dialcast.llm import decontamination
from dialcast.llm.decontamination import RUN, SeedTable, Tile, _word_blocks, find_contaminated
from tests.llm.corpus import ODD_TEXTS, documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def tiled(item, doc):
    """Greedy string tiling by trying every pair of places again and again."""
    in_item, in_doc, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]:
                    if i + n in in_item or j + n in in_doc:
                        break
                    n += 1
                best = min(best, (-n, i, j))
        length, i, j = best
        if -length < RUN:
            return tiles
        tiles.append(Tile(i, j, -length))
        in_item |= set(range(i, i - length))
        in_doc |= set(range(j, j - length))


def test_tiles_match_a_plain_search():
    rng = random.Random(11)
    for _ in range(40):
        item = [rng.choice("abc") for _ in range(rng.randrange(4, 22))]
        doc = [rng.choice("abc") for _ in range(rng.randrange(30))]
        cut = rng.randrange(len(item))
        doc += item[cut:] + ["x"] * rng.randrange(2) + item[:cut]
        found = list(SeedTable([(7, " ".join(item))]).covered(pa.array(["", " ".join(doc)]), 0.0))
        expected = tiled(item, doc)
        assert [t for _, _, tiles in found for t in tiles] == expected
        assert all(row == 1 for row, _, _ in found)


def test_copies_and_reordered_passages_are_found(spark, monkeypatch):
    rng = random.Random(2)
    text = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    items = [text(40) for _ in range(5)]
    halves = items[3].split()
    texts = [
        text(300),
        f"{text(100)} {items[0]}. {text(50)}",
        items[1].upper().replace(" ", ", "),
        " ".join(items[2].split()[:20]),
        f"{' '.join(halves[20:])} {text(30)} {' '.join(halves[:20])}",
        f"{items[0]} {items[4]} {items[0]}",
    ] + ODD_TEXTS
    benchmark = spark.createDataFrame(
        [*enumerate(items), (8, None), (9, ""), (10, "one"), (0, items[0])], "item_id long, text string"
    )
    expected = [(1, 0, 1), (1, 0, 1), (2, 1, 1), (4, 3, 2), (5, 0, 1), (5, 0, 1), (5, 4, 1)]
    for size in (decontamination.BLOCK_CHARACTERS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", size)
        rows = find_contaminated(documents(spark, texts), benchmark).collect()
        assert sorted((r.doc_id, r.item_id, r.n_tiles) for r in rows) == expected
        assert all(r.coverage == 1.0 and r.covered_words == r.item_words == 40 for r in rows)


def test_scripts_without_spaces_are_compared_by_character(spark):
    items = ["水在标准大气压下的沸点是多少度", "にほんでいちばんたかいやまはどこですか", "เมืองหลวงของประเทศไทยคืออะไร"]
    texts = [*items, f"问题：{items[0]}？答案是一百度", f"{items[1][9:]}。{items[1][:9]}", items[2][:9], "今天天气很好我们去公园散步吧"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = find_contaminated(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.n_tiles) for r in rows) == [(0, 0, 1), (1, 1, 1), (2, 2, 1), (3, 0, 1), (4, 1, 2)]
    assert all(r.covered_words == r.item_words == len(items[r.item_id]) for r in rows)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_contaminated(documents(spark, []), benchmark).collect() == []
    assert find_contaminated(documents(spark, ["a b c d e f"]), benchmark.limit(0)).collect() == []


def test_a_phrase_of_very_many_items_costs_little():
    phrase = "which of the following statements is true"
    rng = random.Random(1)
    items = [(i, f"{phrase} " + " ".join(str(rng.random()) for _ in range(20))) for i in range(8000)]
    seeds = SeedTable(items)
    text = " ".join(f"{phrase} {'x y z ' * 10} {i}" for i in range(1200))
    tokens, bounds = next(_word_blocks(pa.array([text])))[1:]
    assert sum(len(runs) for runs in seeds.shared_runs(tokens, bounds, 0.75)) == 0
    assert [found[1] for found in seeds.covered(pa.array([text, text + items[77][1]]), 0.75)] == [77]
