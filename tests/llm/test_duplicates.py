"""Duplicate detection against comparisons of all pairs."""

import hashlib
from collections import defaultdict

import numpy as np
import xxhash

from laketrail.llm import embeddings, exact_dedup, simhash
from laketrail.llm.boilerplate import without_boilerplate
from laketrail.llm.components import connected_components
from laketrail.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode, normalised, without_copies


def reachable(links, nodes):
    """Smallest node reachable from each, by walking the links."""
    near, found = defaultdict(set), {}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for node in sorted(nodes):
        stack = [node]
        while stack:
            at = stack.pop()
            if at not in found:
                found[at] = node
                stack += near[at]
    return found


def test_golomb_code_round_trip():
    draw = np.random.default_rng(1)
    for values in ([], [0], [0, 0, 7], draw.integers(0, 2**56, 5000), draw.integers(0, 40, 5000), [2**56 - 1] * 2):
        values = np.sort(np.array(values, dtype=np.uint64))
        assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()


def test_exact_duplicates(documents, odd_documents, no_documents):
    for docs in (documents, odd_documents):
        groups = defaultdict(list)
        for doc_id, text in docs.select("doc_id", "text").collect():
            groups[normalised(text)].append((-len(text or ""), doc_id is None, doc_id))
        expected = []
        for body, members in groups.items():
            members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
            expected += [(m[2], members[0][2], len(members), k == 0, hashlib.sha256(body).hexdigest()) for k, m in enumerate(members)]
        assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == sorted(expected, key=str)
        kept = without_copies(docs)
        assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates(no_documents).count() == without_copies(no_documents).count() == 0


def test_repeated_ids_and_very_many_copies(monkeypatch, spark):
    rows = [(3, "a b c"), (3, "abc"), (3, "ab  c"), (4, "a bc"), (5, "x"), (None, "x"), (None, "x y")]
    kept = without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and {len(r.text) for r in kept if r.doc_id == 3} == {5} and {r.doc_id for r in kept} == {3, 5, None}
    monkeypatch.setattr(exact_dedup, "MEMBERS", 7)
    copies = spark.range(500).selectExpr("id AS doc_id", "CAST(NULL AS string) AS text")
    found = exact_duplicates(copies).collect()
    assert len(found) == 500 and {(r.keep_id, r.group_size) for r in found} == {(0, 500)} and [r.doc_id for r in found if r.kept] == [0]


def test_sizes_grow_with_the_table():
    small, large = exact_dedup.Sizes.of(1000), exact_dedup.Sizes.of(50_000_000_000)
    assert small == exact_dedup.Sizes(8, 26) and large == exact_dedup.Sizes(14, 31)


def test_near_duplicates(monkeypatch, documents, odd_documents, no_documents):
    def bits(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert all(simhash.fingerprint(t, 4) == bits(t) for t in ("", None, "one", "a b c", "a b c d e f g A B"))
    plain = simhash.near_duplicates(documents, words=4, distance=4).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in plain}
    ids = sorted(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1 :] if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in plain} == reachable(links, ids)
    monkeypatch.setattr(simhash, "TRIE_ROWS", 20)
    assert sorted(simhash.near_duplicates(documents, 4, 4).collect()) == sorted(plain)
    odd = simhash.near_duplicates(odd_documents, 4, 4).collect()
    classes = {r.doc_id: r.component_id for r in odd if r.doc_id}
    assert len(odd) == odd_documents.count() and classes[2] == 1 and classes[5] == classes[6] == 4
    assert simhash.near_duplicates(no_documents, 4, 4).count() == 0
    assert simhash.one_of_each(odd_documents, 4, 4).columns == odd_documents.columns


def test_components(spark):
    draw = np.random.default_rng(2)
    links = [*((k, k + 1) for k in range(60)), *((100, k) for k in range(101, 160)), *map(tuple, draw.integers(200, 400, (90, 2)).tolist()), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert found == reachable(links, linked)


def test_near_vectors(monkeypatch, spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((40, 16))
    vectors = [(centres[k % 40] + 0.17 * draw.standard_normal(16)).tolist() for k in range(600)] + [centres[0].tolist()] * 30
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([*enumerate([*vectors, *odd]), (None, vectors[0])], "vec_id long, embedding array<double>")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1)).tolist()
    expected = np.bincount(np.ravel(close), minlength=len(vectors))
    assert embeddings.signature_sizes(50_000, 0.9, 0.9965) == (24, 10)
    large = embeddings.signature_sizes(2_000_000, 0.9, 0.9965)
    for rows, sizes in ((8_000, None), (40, None), (8_000, large)):
        monkeypatch.setattr(embeddings, "BUCKET_ROWS", rows)
        if sizes:
            monkeypatch.setattr(embeddings, "signature_sizes", lambda *given, sizes=sizes: sizes)
        found = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
        assert len(found) == table.count()
        got = np.array([found[k].n_links for k in range(len(vectors))])
        assert (got <= expected).all() and got.sum() >= 0.99 * expected.sum()
        classes = reachable(close, range(len(vectors)))
        assert np.mean([found[k].component_id == classes[k] for k in range(len(vectors))]) > 0.97
        assert [found[len(vectors) + k].n_links for k in range(7)] == [0, 0, 0, 0, 0, 1, 1]
        assert found[None].n_links == 0 and found[None].kept


def test_near_vectors_of_an_empty_table_and_clashing_names(spark):
    schema = "vec_id long, embedding array<float>, node string, weight string, same string, t string"
    assert embeddings.near_vectors(spark.createDataFrame([], schema)).count() == 0
    found = embeddings.near_vectors(spark.createDataFrame([(k, [1.0, k / 50], "a", "b", "c", "d") for k in range(3)], schema))
    assert sorted(map(tuple, found.collect())) == [(0, 2, 0, True), (1, 2, 0, False), (2, 2, 0, False)]


def test_boilerplate(documents, odd_documents, no_documents):
    for docs, sites in ((documents, 3), (documents, 10), (odd_documents, 2)):
        rows = docs.select("doc_id", "text", "source").collect()
        spread = defaultdict(set)
        for r in rows:
            for line in (r.text or "").split("\n"):
                if line.strip(" ") and r.source is not None:
                    spread[line.strip(" ")].add(r.source)
        expected = [(r.doc_id, None if r.text is None else "\n".join(x for x in r.text.split("\n") if len(spread[x.strip(" ")]) < sites)) for r in rows]
        found = without_boilerplate(docs, sites)
        assert sorted(map(tuple, found.select("doc_id", "text").collect()), key=str) == sorted(expected, key=str)
    assert without_boilerplate(no_documents).count() == 0
