"""Near-duplicate operators against comparisons of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import Row

from carelake.llm import embedding_dedup, simhash_dedup


def groups_of(ids, linked):
    """Least id of each item's group, by joining every linked pair."""
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def plain_simhash(text, size=3):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "Á b c d"]
    for _ in range(40):
        base = list(random.choice(words, 120))
        texts += [" ".join(base), " ".join(base).upper(), "  ".join([*base[:60], "changed", *base[61:]])]
    docs = spark.createDataFrame([Row(doc_id=i * 3, text=t, fingerprint="clash", key=1) for i, t in enumerate(texts)])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_dedup.simhash_groups(docs).collect()}
    prints = {i * 3: plain_simhash(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    group = groups_of(prints, linked)
    assert len(linked) > 40
    assert got == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    kept = simhash_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_golay_keys_meet_for_every_change_of_up_to_three_bits():
    random = np.random.default_rng(2)
    prints = random.integers(-(2**63), 2**63 - 1, 400)
    for flips in (0, 1, 2, 3):
        changed = prints.copy()
        for i in range(len(prints)):
            for bit in random.choice(64, flips, replace=False):
                changed[i] ^= np.array(1 << int(bit), np.uint64).astype(np.int64)
        left = set(zip(*simhash_dedup.fuzzy_keys(prints, 0)))
        right = set(zip(*simhash_dedup.fuzzy_keys(changed, 1)))
        assert {row for _, row in left & right} == set(range(len(prints)))


def test_an_unsupported_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash_dedup.close_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), 4)


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 16)  # so that the large group is cut into blocks
    random = np.random.default_rng(3)
    centres = random.standard_normal((30, 64))
    vectors = [c + random.standard_normal(64) * spread for c in centres for spread in (0.0, 0.1, 0.2)]
    hot = random.standard_normal(64)
    vectors += [hot] * 40 + [hot + random.standard_normal(64) * 0.05 for _ in range(60)]
    rows = [(i, [float(x) for x in v.astype(np.float32)], 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 64, [1.0, None], [float("nan")] * 64, [float("inf")] * 64]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    got = {r.vec_id: r for r in embedding_dedup.embedding_groups(table).collect()}
    units = np.array([r[1] for r in rows[: len(vectors)]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    links = close.sum(axis=1)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.98 * links.sum()
    group = groups_of(range(len(vectors)), np.argwhere(close).tolist())
    agree = sum(got[i].component_id == group[i] for i in group)
    assert agree >= 0.98 * len(group)
    for i in range(1000, 1000 + len(odd)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_lone_pairs_of_vectors_share_a_filter():
    random = np.random.default_rng(4)
    for cosine, least in ((0.9, 0.97), (0.95, 0.985)):
        a = random.standard_normal((1_000, 64))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        aside = random.standard_normal(a.shape)
        aside -= (aside * a).sum(axis=1, keepdims=True) * a
        b = cosine * a + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        shared = set(zip(*embedding_dedup.decode(a))) & set(zip(*embedding_dedup.decode(b)))
        assert len({row for row, _ in shared}) >= least * len(a)


def test_empty_tables_give_empty_results(spark):
    assert simhash_dedup.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert embedding_dedup.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
