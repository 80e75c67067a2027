"""The distributed manifest against a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from keelson.llm.manifest import fold, manifest, proof_digest

COLUMNS = ["doc_id", "source", "lang", "text"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def plain_tree(nodes):
    """The last node left, and for each of the nodes its siblings level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            start = at[i] // 8 * 8
            path.append("".join(nodes[start : at[i]] + nodes[at[i] + 1 : start + 8]))
            at[i] //= 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], ["".join(path) for path in paths]


def plain_manifest(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([node for _, _, node in sorted(groups[g])]) for g in order]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return sorted(
        (str(i if known else None), node, subroot, root, digest(path + top))
        for g, (subroot, paths), top in zip(order, trees, tops)
        for (known, i, node), path in zip(sorted(groups[g]), paths)
    )


def found_rows(docs):
    found = manifest(docs, COLUMNS).withColumn("proof", proof_digest(F.col("path")))
    assert found.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    return sorted((str(r["id"]), r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found.collect())


def test_manifest_matches_a_plain_tree(spark, odd_docs, no_docs):
    assert found_rows(odd_docs) == plain_manifest(odd_docs.collect())
    assert manifest(no_docs, COLUMNS).count() == 0


@pytest.mark.parametrize("groups", [1, 11])
def test_trees_of_several_blocks(spark, groups):
    rows = [(i * 7 % 5003, f"text {i}", f"g{i % groups}" if i % 3 else "g0", None) for i in range(5003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3)
    assert found_rows(docs) == plain_manifest(docs.collect())


def test_claimed_values_are_found_out(spark, odd_docs):
    docs = odd_docs.where("doc_id in (6, 7, 8)")
    found = manifest(docs, COLUMNS, claims={"text": F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))})
    holds = {r["id"]: r["holds"] for r in found.select("id", (fold(F.col("claimed"), F.col("path")) == F.col("root")).alias("holds")).collect()}
    assert holds == {6: True, 7: False, 8: True}
