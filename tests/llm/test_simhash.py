"""SimHash components against comparing every pair."""

import random

import numpy as np
import xxhash

from keyflow.llm.simhash import _stars, fingerprint, near_duplicates, without_near_duplicates


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def made_up_texts() -> list[tuple]:
    pick = random.Random(4)
    base = [" ".join(pick.choices("ABCDEFGHIJ", k=400)) for _ in range(6)]
    rows = [(None,), ("",), (" \t",), ("one",), ("ONE",), ("one Two",), ("Éa b c d",)] + [(t,) for t in base]
    for k in range(36):
        words = base[k % 6].split(" ")
        for _ in range(k // 6):
            words[pick.randrange(len(words))] = "new"
        rows.append((" ".join(words),))
    rows += [("same words " * 300,)] * 9
    return [(100 - i, text, "x", "y") for i, (text,) in enumerate(rows)]


def test_components_equal_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, root string")
    marks = {r[0]: plain_fingerprint(r[1]) for r in rows}
    expected = plain_components(marks)
    assert len(set(expected.values())) < len(set(marks.values()))
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == expected and len(got) == len(rows)
    assert {r.doc_id: r.fingerprint for r in got} == {i: f"{m:016x}" for i, m in marks.items()}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_long_text_is_hashed_whole():
    text = " ".join(str(i % 997) for i in range(70_000))
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_stars_join_what_close_pairs_join():
    pick = np.random.default_rng(1)
    seeds = pick.integers(0, 1 << 63, 12, dtype=np.uint64)
    near = np.unique(np.concatenate([seeds, *[seeds ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for b, c in pick.integers(0, 63, (60, 2))]]))
    left, right = near[::2], near[1::2]
    a, b = _stars(left, right, 3)
    assert len(a) <= len(near)

    def groups(pairs):
        root = {int(n): int(n) for n in near}
        for _ in near:
            for x, y in pairs:
                root[x] = root[y] = min(root[x], root[y])
        return root

    close = [(int(x), int(y)) for x in left for y in right if (int(x) ^ int(y)).bit_count() <= 3]
    assert groups(close) == groups(list(zip(a.tolist(), b.tolist())))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
