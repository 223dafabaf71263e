"""The dataset manifest against trees built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from keyloom.llm import manifest
from keyloom.session import new_run_dir

SCHEMA = "doc_id long, source string, text string, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(tree, place):
    found = []
    for level in tree[:-1]:
        run = place // 16 * 16
        found.append(("".join(level[run:place]), "".join(level[place + 1:run + 16])))
        place //= 16
    return found


def test_proofs(spark):
    """Sources of 1 to 300 rows, more than 16 of them, with nulls and repeated rows."""
    sizes = {None: 3, "": 1, "é": 17, "z": 300, "a": 16} | {f"s{i}": 2 for i in range(20)}
    rows = [(i * 7 % 1000, source, f"text {i % 50}", "mine") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, "mine"), (5, "z", "twice", None), (5, "z", "twice", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    digest = manifest.digest_of("doc_id", "source", "text")
    folder = new_run_dir(spark, "test_manifest")
    manifest.write_manifest(docs.select("doc_id", "source", "text", digest.alias("digest")), folder)

    groups = {}
    for i, source, text, _ in rows:
        groups.setdefault(source, []).append(((i is not None, i or 0), leaf(i, source, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([d for _, d in sorted(groups[s])]) for s in order]
    top = levels([t[-1][0] for t in trees])
    want = sorted((d, tree[-1][0], top[-1][0], tuple(siblings(tree, i) + siblings(top, k)))
                  for k, tree in enumerate(trees) for i, d in enumerate(tree[0]))

    found = manifest.find_proofs(spark, folder).withColumn("folded", manifest.fold_proof("digest")).withColumn("summed", manifest.digest_of_proof())
    found = found.collect()
    assert sorted((r.digest, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in found) == want
    assert manifest.read_root(spark, folder) == top[-1][0]
    assert all(r.folded == r.root and r.summed == sha("".join(s.left + s.right for s in r.proof)) for r in found)

    some = manifest.find_proofs(spark, folder, spark.createDataFrame([(7, "z"), (7, "z"), (8, "none")], "doc_id long, source string"))
    changed = some.select("doc_id", "root", manifest.fold_proof(F.sha2(F.lit("other"), 256)).alias("folded")).collect()
    assert [r.doc_id for r in changed] == [7] and changed[0].folded != changed[0].root


def test_one_row_and_no_row(spark):
    for rows, root in (([(1, "a", "x", "")], leaf(1)), ([], None)):
        folder = new_run_dir(spark, "test_manifest")
        docs = spark.createDataFrame(rows, SCHEMA)
        manifest.write_manifest(docs.select("doc_id", "source", manifest.digest_of("doc_id").alias("digest")), folder)
        found = manifest.find_proofs(spark, folder).collect()
        assert manifest.read_root(spark, folder) == root
        assert [(r.digest, r.subroot, r.root, r.proof) for r in found] == ([(root, root, root, [])] if root else [])
