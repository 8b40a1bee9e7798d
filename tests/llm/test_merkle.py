import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quotestream.llm import merkle
from quotestream.llm.merkle import add_proofs, fold, proof_digest, record_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, tree int, siblings int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def record(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of a list of digests and, for each of them, its siblings from below to above."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for leaf in owners[at]:
                    siblings[leaf].append((run.index(at), [nodes[i] for i in run if i != at]))
        owners = [[leaf for at in run for leaf in owners[at]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    """Leaf, root of the group, root and digest of the siblings, for every row in order."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, record(row[:5])))
        leaves = [record(row[:5]) for row in ordered]
        built[name] = (leaves, *tree(leaves), ordered)
    root, above = tree([built[name][1] for name in names])
    found = []
    for name, higher in zip(names, above):
        leaves, subroot, siblings, ordered = built[name]
        for row, leaf, own in zip(ordered, leaves, siblings):
            proof = digest("".join(node for _, level in own + higher for node in level))
            found.append((row[0], leaf, subroot, root, proof))
    return found


@pytest.fixture(scope="module")
def table():
    draw = random.Random(5)
    sizes = {None: 4, "": 1, "a": 100, "B": 27, "é": 28, "z": 2, "\U0001f600": 3}
    rows = [(0, name, draw.choice(["en", None]), draw.choice([None, 7]), draw.choice(["", None, "a\nb", "ü"]), "x", 1, 2)
            for name, size in sizes.items() for _ in range(size)]
    ids = draw.sample(range(-50, 5000), len(rows))
    rows = [(key, *row[1:]) for key, row in zip(ids, rows)]
    return rows + [(None, "a", None, None, None, None, None, None)] * 2 + [(9999, "a", "en", 1, t, "x", 1, 2) for t in "ccb"]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_equals_a_tree_built_in_memory(spark, table, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", merkle.FAN**levels)
    rows = spark.createDataFrame(table, SCHEMA).repartition(5).withColumn("leaf", record_digest(*COLUMNS))
    found = add_proofs(rows)
    assert found.columns == [*COLUMNS, "place", "tree", "leaf", "siblings", "subroot", "root"]
    found = found.select("doc_id", "leaf", "subroot", "root", proof_digest(), fold("leaf").alias("folded")).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == sorted(expected(table), key=str)
    assert all(r.folded == r.root for r in found)


def test_changed_rows_do_not_fold_to_the_root(spark, table):
    rows = spark.createDataFrame(table, SCHEMA).withColumn("leaf", record_digest(*COLUMNS))
    altered = rows.withColumn("altered", record_digest(*COLUMNS[:4], F.translate("text", "\n", "")))
    found = add_proofs(altered).select("text", "root", fold("altered").alias("folded")).collect()
    assert all((r.folded == r.root) == ("\n" not in (r.text or "")) for r in found)


def test_single_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x")], "doc_id long, source string, leaf string")
    found = add_proofs(rows).first()
    assert (found.siblings, found.subroot, found.root) == ([], "x", "x")
    assert add_proofs(rows.where("doc_id = 2")).collect() == []
