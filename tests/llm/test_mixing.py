"""Source mixing: quotas against one-by-one awards, and the words that documents give. All texts are made up."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwise.llm import mixing

COUNTS = st.integers(1, 6).flatmap(lambda n: st.tuples(
    st.lists(st.integers(0, 50), min_size=n, max_size=n), st.lists(st.integers(0, 30), min_size=n, max_size=n)))


@settings(max_examples=200, deadline=None)
@given(COUNTS, st.integers(0, 100))
def test_quotas_are_the_first_awards(counts, seats):
    wanted, limits = [float(w) for w in counts[0]], counts[1]
    dealt = [0] * len(wanted)
    for _ in range(seats):
        open_ = [i for i, w in enumerate(wanted) if w > 0 and dealt[i] < limits[i]]
        if not open_:
            break
        dealt[max(open_, key=lambda i: (wanted[i] / (2 * dealt[i] + 1), -i))] += 1
    assert mixing.apportion(wanted, limits, seats) == dealt


def test_permutation_takes_every_place_once():
    for size in (1, 2, 3, 17, 1000):
        for key in (0, 9):
            assert sorted(mixing.permuted(np.arange(size), size, key).tolist()) == list(range(size))
    assert mixing.permuted(np.arange(1000), 1000, 1).tolist() != mixing.permuted(np.arange(1000), 1000, 2).tolist()


def test_excess_goes_to_the_others_by_weight():
    # By weight the first would give 500 of 800; it has 200, so the rest share 600 as 2 to 1 and the third stops at 100.
    assert mixing.fill_targets([100, 900, 50], [5, 2, 1], 800 / 1050) == [200.0, 500.0, 100.0]
    assert mixing.fill_targets([0, 0], [5, 2], 1.5) == [0.0, 0.0]
    assert mixing.fill_targets([], [], 1.5) == []


def rows() -> list[tuple]:
    sources = ["a", "a", "a", "b", "é", None]
    made = [(i, sources[i % 6], " ".join(["word"] * (i * 37 % 400))) for i in range(300)]
    return made + [(900, "b", None), (901, "empty", ""), (902, "empty", " \n\t"), (903, "b", "w " * 50_000), (904, "tiny", "one"),
                   (None, "a", "x y"), (None, None, "x y"), (7, "a", "again and again"), (7, "a", "again and again")]


def test_documents_give_what_the_weights_ask(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, source string, text string").withColumns({"size": F.lit("s"), "group": F.lit(1), "start": F.lit(2)})
    weigh = lambda sources: [(5, 2, 1)[i % 3] for i in range(len(sources))]
    got = mixing.mix_sources(docs.repartition(5), weigh, 1.5).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter((i, s, len((t or "").split())) for i, s, t in rows())
    taken, targets, shards = defaultdict(int), {}, Counter()
    for r in got:
        words = Counter(w for span in r.spans for w in range(span.start, span.end))
        assert all(0 <= w < r.size and n <= 2 for w, n in words.items())
        taken[r.source] += words.total()
        targets[r.source] = (r.target, r.source_size)
        for span in r.spans:
            shards[span.shard] += span.end - span.start
    total = sum(r.size for r in got)
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - target) <= mixing.BLOCK_WORDS and target <= 2 * size for s, (target, size) in targets.items())
    assert targets["tiny"] == (2.0, 1) and taken["tiny"] == 2 and taken["empty"] == 0
    assert len(shards) == mixing.SHARDS and max(shards.values()) - min(shards.values()) <= 4 * mixing.BLOCK_WORDS
    again = mixing.mix_sources(docs.repartition(2, "text"), weigh, 1.5).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    assert mixing.mix_sources(docs.limit(0), weigh, 1.5).count() == 0
