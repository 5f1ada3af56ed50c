"""The manifest against trees that are built plainly, node by node."""

import hashlib
from collections import Counter, defaultdict

import pytest

from marketstar.llm import manifest

TYPES = "doc_id long, source string, lang string, n_chars long, text string, position long, digest string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fan_out):
    """The top, and per leaf what stands left and right of it on each level."""
    paths, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, k in zip(paths, places):
            first = k - k % fan_out
            path.append(("".join(level[first:k]), "".join(level[k + 1:first + fan_out])))
        places = [k // fan_out for k in places]
        level = [sha("".join(level[k:k + fan_out])) for k in range(0, len(level), fan_out)]
    return level[0], paths


def plain(rows, changed, fan_out):
    """Per row: doc_id, leaf, subroot, root, digest of the siblings, root that the changed copy leads to, whether it is right."""
    groups = defaultdict(list)
    for row, copy in zip(rows, changed):
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row[:5]), leaf(copy[:5]), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[g])], fan_out) for g in names]
    root, above = tree([top for top, _ in trees], fan_out)
    for name, (top, paths), higher in zip(names, trees, above):
        for (_, _, own, copy, doc_id), path in zip(sorted(groups[name]), paths):
            for left, right in path + higher:
                copy = sha(left + copy + right)
            yield doc_id, own, top, root, sha("".join(a + b for a, b in path + higher)), copy, copy == root


@pytest.mark.parametrize("fan_out, levels", [(2, 2), (2, 10), (3, 1)])
def test_every_proof_leads_to_the_root(spark, monkeypatch, fan_out, levels):
    monkeypatch.setattr(manifest, "FAN_OUT", fan_out)
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", fan_out ** levels)
    langs = [None, "", "de", "é", "zz"] + ["en"] * 12
    rows = [(i, f"s{i % 3}", langs[i % 17], i, f"text {i} é\x00", i, "d", "t") for i in range(70)]
    # Odd rows: no id, no values, a repeated row, a very long text.
    rows += [(None, None, "en", None, None, 1, "d", "t"), (None, "s", "en", 1, "", 1, "d", "t"), rows[20], rows[20],
             (999, "s", "alone", 3, "x" * 3_000_000, 1, "d", "t")]
    # Every third copy came back with another length.
    changed = [(*r[:3], r[3] + 1, *r[4:]) if r[3] is not None and k % 3 == 0 and r != rows[20] else r for k, r in enumerate(rows)]
    fields = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([(*r, c[:5]) for r, c in zip(rows, changed)], f"{TYPES}, received struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    got = manifest.verify(docs)
    assert Counter(map(tuple, got.collect())) == Counter(plain(rows, changed, fan_out))


def test_no_rows_no_root(spark):
    docs = spark.createDataFrame([], f"{TYPES}, received struct<doc_id:long,source:string,lang:string,n_chars:long,text:string>")
    assert manifest.verify(docs).collect() == []
