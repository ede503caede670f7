"""Merkle manifests, compared with a plain recursive version. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from cardsieve.llm import manifest
from tests.conftest import bag, rows_of

SCHEMA = "name string, id long, value string"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over ``nodes``, and each one's siblings from below."""
    ways, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, place):
            if at ^ 1 < len(nodes):
                way.append((nodes[at ^ 1], at & 1))
            else:
                way.append(None)
        nodes = [hashed(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        place = [at >> 1 for at in place]
    return nodes[0], ways


def brute_force(rows: list[tuple], changed: set[int]) -> tuple[str, list[tuple]]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    for members in groups.values():
        members.sort(key=lambda row: (row[1] is not None, row[1] or 0, leaf(*row)))
    below = {name: tree([leaf(*row) for row in groups[name]]) for name in names}
    root, tops = tree([below[name][0] for name in names])
    found = []
    for name, top in zip(names, tops):
        for row, way in zip(groups[name], below[name][1]):
            digest = leaf(*row[:2], "changed") if row[1] in changed else leaf(*row)
            for step in way + top:
                other, before = step or ("", 0)
                digest = hashed(other, digest) if before else hashed(digest, other)
            proof = "".join(step[0] for step in way + top if step)
            found.append((row[1], leaf(*row), below[name][0], proof, digest, digest == root))
    return root, bag(found)


GROUPS = {
    "many sizes": [("b", 9), ("a", 1), (None, 4), ("é", 2), ("", 3), ("c", 17), ("d", 8), ("e", 33)],
    "one group": [("a", 21)],
    "one row": [(None, 1)],
}


@pytest.mark.parametrize("levels", [2, 10])
@pytest.mark.parametrize("sizes", GROUPS.values(), ids=GROUPS)
def test_proofs_match_a_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(name, 100 * g + i, f"text {i}") for g, (name, n) in enumerate(sizes) for i in range(n)]
    rows += [(sizes[0][0], None, None), (sizes[0][0], 0, "text 0")] if len(rows) > 1 else []
    changed = {i for _, i, _ in rows if i is not None and i % 7 == 3}
    root, expected = brute_force(rows, changed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    now = f"if(id IN ({','.join(map(str, changed or {-1}))}), 'changed', value) AS now"
    leaves = df.selectExpr("*", now).select("name", "id", manifest.leaf_digest(["name", "id", "value"]).alias("leaf"), manifest.leaf_digest(["name", "id", "now"]).alias("now"))
    built = manifest.build_manifest(leaves, "name", ["id"])
    assert built.root.hex() == root
    found = manifest.checked_leaves(built, "now")
    digests = (manifest.written(found[c]).alias(c) for c in ("leaf", "subroot", "proof", "folded_root"))
    assert rows_of(found.select("id", *digests, "verified")) == expected


def test_no_rows(spark):
    leaves = spark.createDataFrame([], "name string, id long, leaf binary")
    built = manifest.build_manifest(leaves, "name", ["id"])
    assert built.root is None
    assert manifest.checked_leaves(built, "leaf").count() == 0
