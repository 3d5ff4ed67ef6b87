"""Near-duplicate groups, components, the source mix and quality cutoffs."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import components, mixing, quality_rules, simhash


def _plain_components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_connected_components(spark):
    random.seed(5)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(60)] + [(random.randrange(200, 400), random.randrange(200, 400)) for _ in range(80)]
    rows = components.connected_components(spark.createDataFrame([*links, links[0], (None, 3)], "a long, b long")).collect()
    real = [(a, b) for a, b in links if a != b]
    assert {r.node: r.component for r in rows} == _plain_components({n for pair in real for n in pair}, real)
    assert len(rows) == len({r.node for r in rows})


def _near(prints, radius):
    return [(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if (prints[i] ^ prints[j]).bit_count() <= radius]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_pairs(radius):
    rng = random.Random(radius)
    centre = [rng.getrandbits(64) for _ in range(4)]
    prints = [centre[i % 4] ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for i in range(300)]
    found = set()
    for i, j in simhash.linked_pairs(np.array(prints, np.uint64), np.zeros(300, int), radius):
        found |= set(zip(i.tolist(), j.tolist(), strict=True))
    assert found == set(_near(prints, radius))


@pytest.mark.parametrize("block", [7, 512])
def test_links_join_all_near_fingerprints(spark, block):
    rng = random.Random(3)
    prints = {0}
    for _ in range(6):
        walk = rng.getrandbits(64)
        for _ in range(40):
            walk ^= 1 << rng.randrange(64) | (1 << rng.randrange(64)) * (rng.random() < 0.6)
            prints.add(walk)
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) * (p >> 63)) for i, p in enumerate(prints)]
    links = simhash.link_fingerprints(spark.createDataFrame(signed, "node long, fingerprint long"), 2, block).collect()
    nodes = range(len(prints))
    assert _plain_components(nodes, links) == _plain_components(nodes, _near(prints, 2))


def test_near_fingerprints_of_different_partitions_are_linked(spark):
    rng = random.Random(8)
    prints = [rng.getrandbits(63) for _ in range(20_000)]
    # Each of the first 500 has a near copy at the other end of the table.
    prints += [p ^ 1 << rng.randrange(63) for p in prints[:500]]
    distinct = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long").repartition(8, "node")
    links = simhash.link_fingerprints(distinct, 2).collect()
    assert {(min(r), max(r)) for r in links} == {(i, 20_000 + i) for i in range(500)}


@pytest.mark.parametrize("free_bits", [12, 32])
def test_large_buckets_are_split(spark, free_bits):
    """Fingerprints that all share their other bits: copies don't grow with their number."""
    rng = random.Random(free_bits)
    copies = []
    for size in (500, 4000):
        prints = [(i, p) for i, p in enumerate(rng.sample(range(1 << free_bits), size))]
        buckets = simhash.small_buckets(spark.createDataFrame(prints, "node long, fingerprint long"), 2, 64)
        copies.append(buckets.count() / size)
        largest = buckets.groupBy("mask", "key").count().agg({"count": "max"}).first()[0]
        assert largest <= 64
    assert copies[1] <= 6 * 3**5 and (free_bits < 32 or copies[1] < 30)


def test_near_duplicate_groups(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(500)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(5)]
    rows = [(i, base[i % 5] if i < 20 else base[i % 5].replace(" w7 ", " other ", 1), 1) for i in range(40)]
    rows += [(100, None, 1), (101, " ", 1), (102, "short", 1), (103, "SHORT", 1), (103, "SHORT", 1), (None, "lost", 1)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id int")).collect()
    assert len(found) == len(rows)
    prints = {r.doc_id: r.fingerprint & (1 << 64) - 1 for r in found if r.doc_id is not None}
    ids = sorted(prints)
    links = [(ids[i], ids[j]) for i, j in _near([prints[i] for i in ids], 2)]
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == _plain_components(ids, links)


def test_only_fingerprints_link_documents(spark, monkeypatch):
    """Null ids join the groups on both sides of them, and a repeated id joins nothing."""
    prints = {"a": 0b1, "b": 0b111, "c": 0b11111, "d": 0xFF << 20, "e": 0xFF << 40, "f": 0xFF << 50}
    rows = [(7, "a"), (None, "b"), (5, "c"), (9, "d"), (3, "d"), (3, "e"), (8, "e"), (None, "f")]
    signed = spark.createDataFrame([(i, prints[t]) for i, t in rows], "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: signed)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    group = {"a": 5, "b": 5, "c": 5, "d": 3, "e": 3, "f": None}
    assert sorted(str(tuple(r)) for r in found) == sorted(str((i, prints[t], group[t])) for i, t in rows)


def _seats_one_by_one(votes, house):
    seats = dict.fromkeys(votes, 0)
    for _ in range(house):
        seats[max(votes, key=lambda p: (Fraction(votes[p], 2 * seats[p] + 1), -p))] += 1
    return seats


@pytest.mark.parametrize("house", [0, 1, 3, 50, 997])
def test_apportionment_equals_one_seat_at_a_time(spark, house):
    rng = random.Random(house)
    votes = {p: rng.choice([0, 3, 17, 40, 41, 5000]) for p in range(30)} | {30: 90_000}
    rows = spark.createDataFrame([(p, float(v)) for p, v in votes.items()], "party int, votes double")
    found = mixing.sainte_lague(rows, F.lit(house), "votes", [], ["party"]).collect()
    expected = _seats_one_by_one(votes, house)
    # Equal quotients may fall to either party.
    assert sum(r.seats for r in found) == house
    assert sorted(r.seats for r in found) == sorted(expected.values())


def _plain_targets(sizes, weights, most):
    left, open_, target = float(sum(sizes.values())), set(sizes), {}
    while True:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * left / total >= most * sizes[s]} if open_ and total else set()
        if not full:
            return target | {s: weights[s] * left / total for s in open_}
        for s in full:
            target[s] = most * sizes[s]
        left -= sum(target[s] for s in full)
        open_ -= full


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(2)
    rows, i = [], 0
    for source, n in (("a", 10), ("b", 900), ("c", 40), ("é", 3), (None, 60), ("Z", 120)):
        for _ in range(n):
            rows.append((i, " ".join(f"w{k}" for k in range(rng.choice([0, 3, 50, 300, 1200]))), source, 1))
            i += 1
    rows.append((i, None, "b", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int")
    plan = mixing.plan_mix(docs, mixing.rotating_weights(docs), shard_words=20_000)
    return docs, plan, plan.collect()


def test_mix_meets_its_targets(mixed):
    docs, _, rows = mixed
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    expected = _plain_targets(dict(sizes), {s: 1 + i % 3 for i, s in enumerate(order)}, 3)
    assert len(rows) == docs.count()
    for source in sizes:
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 128, source


def test_mix_agrees_when_run_again(mixed):
    docs, _, rows = mixed
    again = mixing.plan_mix(docs.repartition(7), mixing.rotating_weights(docs), shard_words=20_000).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_mixed_documents_hold_the_words_taken(mixed):
    docs, plan, rows = mixed
    out = mixing.mixed_documents(docs, plan)
    assert out.columns == docs.columns
    words = defaultdict(int)
    for r in out.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_mix_of_nothing(spark, mixed):
    none = mixed[0].where("false")
    assert mixing.plan_mix(none, mixing.rotating_weights(none)).count() == 0


@pytest.mark.parametrize(("k", "n", "p"), [(0, 10, 0.1), (3, 40, 0.05), (40, 40, 0.5), (12, 900, 0.02)])
def test_binomial_tail(k, n, p):
    assert quality_rules.binomial_at_most(k, n, p) == pytest.approx(sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_cutoffs_limit_the_loss_of_good_documents(spark):
    rng = random.Random(4)

    def text(share):
        return " ".join("#" * 4 if rng.random() < share else f"word{rng.randrange(10**6)}" for _ in range(80))

    good = [(i, text(0.02), "en") for i in range(3000)]
    rows = good + [(10_000 + i, text(0.8), "en") for i in range(50)] + [(20_000, " ".join(f"#{i}##" for i in range(80)), "rare"), (20_001, None, None), (20_002, "few words", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    measured = quality_rules.with_measures(quality_rules.measure_documents(docs, "lang"))
    cutoffs = quality_rules.calibrate(measured.where("doc_id < 2000 and not base_failed"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(measured, cutoffs).collect()}
    assert len(kept) == len(rows)
    assert sum(not kept[i] for i in range(2000, 3000)) <= 20
    assert not any(kept[10_000 + i] for i in range(50))
    # Nothing is proven for a stratum without labels, so only the base rules hold there.
    assert kept[20_000] and not kept[20_001] and not kept[20_002]


def test_too_few_labels_prove_nothing(spark):
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(90)), "en") for i in range(20)], "doc_id long, text string, lang string")
    measured = quality_rules.with_measures(quality_rules.measure_documents(docs, "lang"))
    row = quality_rules.calibrate(measured).first()
    assert all(row[f"max_{m}"] is None for m in quality_rules.MEASURES)


def test_few_hundred_labels_prove_joint_cutoffs(spark):
    # Clean documents, and made-up junk with a symbol in every fourth word.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(60)), "de") for i in range(250)]
    rows += [(1000 + i, " ".join(f"w{i}x{k}" + "#" * (k % 4 == 0) for k in range(60)), "de") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    measured = quality_rules.with_measures(quality_rules.measure_documents(docs, "lang"))
    cutoffs = quality_rules.calibrate(measured.where("doc_id < 1000"))
    assert {r.doc_id for r in quality_rules.judge(measured, cutoffs).where("kept").collect()} == set(range(250))


def test_a_measure_without_cutoff_does_not_stop_the_others():
    # A tenth of the good documents exceeds ten of the cutoffs for symbols.
    exceeded = np.array([[10, 0, 0, 0], [0, 0, 0, 0]])
    found = quality_rules.strictest_cutoffs(exceeded, np.array([100, 900]), 0.02, 0.05)
    assert found == {"symbol_share": 0.4, "dup_line_share": 0.01, "repeat_word_share": 0.01, "mean_word_chars": 8.0}
