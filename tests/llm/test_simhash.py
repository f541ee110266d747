"""SimHash groups against all pairs of small sets."""

import random

import xxhash

from motorstar.llm import components, simhash

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def plain_fingerprint(text):
    found = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, linked):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def test_fingerprint_equals_a_bitwise_count():
    for text in ["", " \n", "One", "one TWO", "É é İ a　b", "a b c d a b c d e", "x " * 70000]:
        assert simhash.fingerprint(text) % 2 ** 64 == plain_fingerprint(text)


def test_components_of_random_links_and_a_long_chain(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7), (5000, 4000), (5000, 4000)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "x long, y long")).collect()}
    nodes = {v for a, b in links if a != b for v in (a, b)}
    assert got == roots(nodes, [x for x in links if x[0] != x[1]])
    assert components.components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_close_fingerprints_are_all_connected(spark):
    rng = random.Random(4)
    values = {0, -1, 1 << 62, -(1 << 63)}
    for _ in range(25):
        v = rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            values.add(v - (1 << 64) if v >> 63 else v)
            v ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64)) | (rng.random() < 0.3) << rng.randrange(64)
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2 ** 64).bit_count() <= 2]
    assert pairs
    out = simhash.grouped(spark.createDataFrame([(v,) for v in values for _ in range(2)], "fingerprint long"))
    assert {r.fingerprint: r.component for r in out.collect()} == roots(values, pairs)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(3, text, "", None), (2, text, "", None), (2, text, "", None), (None, text, "x", None), (5, None, "", None),
            (6, "", "", None), (9, "something else entirely", "", None), (None, "no id here", "", None),
            (None, "no id here", "", None)]
    out = simhash.one_per_group(spark.createDataFrame(rows, SCHEMA))
    assert out.columns == ["doc_id", "text", "fingerprint", "component"]
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == [
        (0, "no id here"), (2, text), (5, ""), (9, "something else entirely")]
    assert simhash.one_per_group(spark.createDataFrame([], SCHEMA)).count() == 0
