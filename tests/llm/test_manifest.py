"""The manifest against trees that are built in plain Python."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tablewright.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of some nodes, and the siblings and sides of each on its way there."""
    paths, members = [([], "") for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), 2):
            pair = nodes[i : i + 2]
            for k in range(len(pair)):
                for m in members[i + k]:
                    siblings, sides = paths[m]
                    paths[m] = (siblings + [pair[1 - k]] if len(pair) > 1 else siblings, sides + ("RL"[k] if len(pair) > 1 else "-"))
            above.append(h(*pair))
            joined.append(sum(members[i : i + 2], []))
        nodes, members = above, joined
    return nodes[0], paths


def plain_manifest(rows):
    """(key, leaf, subroot, root, siblings, sides) of rows (doc_id, source, lang, n_chars, text)."""
    rows = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[2])]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return [
        (r[0], leaf(r), top, root, "".join(own + outer), sides + outer_sides)
        for g, (top, paths), (outer, outer_sides) in zip(groups, trees, above)
        for r, (own, sides) in zip(g, paths)
    ]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def made_up_rows(sizes):
    rng, ids = random.Random(4), iter(random.Random(5).sample(range(-500, 5000), 600))
    return [
        (next(ids), rng.choice(["a", "é", None]), lang, rng.choice([None, 3]), rng.choice(["", None, "Rain\nfalls", "x" * 70]))
        for lang, n in sizes.items()
        for _ in range(n)
    ]


def found(df, block):
    columns = ["doc_id", "leaf", "subroot", "root", "siblings", "sides"]
    rows = manifest.manifest(df, block=block).collect()
    assert all(r.folded_root == r.root for r in rows)
    return sorted(tuple(r[c] for c in columns) for r in rows)


def test_trees_of_all_sizes_match_plain_ones(spark):
    sizes = {None: 3, "": 1, "en": 67, "de": 2, "zh": 5, "é": 8, "fr": 16, "it": 9, "pl": 33}
    rows = made_up_rows(sizes)
    assert found(spark.createDataFrame(rows, SCHEMA), 4) == sorted(plain_manifest(rows))
    one = made_up_rows({"en": 1})
    assert found(spark.createDataFrame(one, SCHEMA), 4) == plain_manifest(one)


def test_repeated_rows_and_null_keys(spark):
    rows = [(None, "a", "en", 1, "x")] * 5 + [(None, "a", "en", 1, "y"), (7, None, None, None, None), (7, None, None, None, None), (7, "b", None, 2, "z")]
    def key(r):
        return tuple((v is not None, v) for v in r)
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"tree": F.lit(1), "node": F.lit("x"), "siblings": F.lit(None)})
    got = [tuple(r) for r in manifest.manifest(df, block=2).select("doc_id", "leaf", "subroot", "root", "siblings", "sides").collect()]
    assert sorted(got, key=key) == sorted(plain_manifest(rows), key=key)
    assert manifest.manifest(df.limit(0)).collect() == []


def test_only_changed_documents_fail(spark):
    rows = made_up_rows({"en": 30, "de": 7})
    df = spark.createDataFrame(rows, SCHEMA)
    changed = {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    got = {r.doc_id: r.folded_root == r.root for r in manifest.manifest(df, found=changed, block=8).collect()}
    assert got == {r[0]: r[0] % 3 != 0 or r[3] is None for r in rows}
