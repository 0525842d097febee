"""Merkle proofs against a tree built in plain Python.  The rows are made up for the tests."""

import zlib
from hashlib import sha256

import pytest

from sparkmarts.llm import jobs

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, `at` string, digest string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(nodes):
    """The root, and for each node the digests before and after it on every level."""
    steps, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(own):
            run = nodes[at // 8 * 8 : at // 8 * 8 + 8]
            steps[i].append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        own = [at // 8 for at in own]
    return nodes[0], steps


def expected(rows):
    if not rows:
        return
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row["lang"], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    trees = [tree([leaf(r) for r in by_lang[lang]]) for lang in langs]
    root, above = tree([t[0] for t in trees])
    for lang, (subroot, proofs), top in zip(langs, trees, above, strict=True):
        for row, proof in zip(by_lang[lang], proofs, strict=True):
            node = leaf(row)
            if row["doc_id"] is not None and row["text"] and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                node = leaf(row | {"text": "".join(c.lower() if c.isascii() else c for c in row["text"])})
            for before, after in proof + top:
                node = digest(before + node + after)
            siblings = digest("".join(a + b for a, b in proof + top))
            yield row["doc_id"], leaf(row), subroot, root, siblings, node, node == root


def found(spark, rows, folder):
    table = spark.createDataFrame([(*(r[f] for f in ("doc_id", "text", "lang", "source", "n_chars")), "x", "y", "z") for r in rows], SCHEMA)
    table.write.parquet(f"{folder}/documents.parquet")
    return [tuple(r) for r in jobs.document_manifest(spark, folder).collect()]


def row(doc_id, lang, text="Some Text É"):
    return {"doc_id": doc_id, "lang": lang, "text": text, "source": None, "n_chars": 3}


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [row(1, "en")],
        [row(1, "en"), row(2, "en"), row(2, "en"), row(None, "en", None), row(5, None), row(6, "")],
        [row(i, "en" if i % 5 else "de") for i in range(9, 700)],  # more than one block of nodes
        [row(i, f"l{i % 20}", "A" * (i % 3)) for i in range(60)],  # more trees than one run holds
    ],
    ids=["empty", "one", "odd", "blocks", "trees"],
)
def test_proofs_equal_a_plain_tree(spark, scratch, rows):
    assert sorted(found(spark, rows, scratch), key=str) == sorted(expected(rows), key=str)
