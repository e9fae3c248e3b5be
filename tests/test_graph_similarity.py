import json
import itertools
import random
import pytest
from snapsift.operators import graph
from snapsift.operators.graph import coauthor_components, connected_components
from snapsift.operators.similarity import candidate_pairs, near_duplicate_titles, similar_sets
from snapsift.operators.works import current_works


@pytest.mark.parametrize("edges_at_once", [1_000_000, 40])
def test_components_match_union_find(spark, monkeypatch, edges_at_once):
    monkeypatch.setattr(graph, "EDGES", edges_at_once)
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    nd = spark.createDataFrame([(n,) for n in nodes], "id string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(nd, ed).collect()}
    assert got == want


@pytest.mark.parametrize("threshold, longest, most", [(0.8, 14, 200), (0.8, 60, 8000), (0.5, 9, 400)])
def test_only_sets_that_are_about_similar_meet(spark, threshold, longest, most):
    """Made-up sets of words from a small vocabulary, where any two may share a rare word."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    sets = [set(rng.sample(vocabulary, rng.randint(1, longest))) for _ in range(500)]
    for words in rng.sample(sets, 200):  # some with a few words more, less or changed
        kept = sorted(words)[rng.randint(0, len(words) // 5) :]
        sets.append({*kept, *rng.sample(vocabulary, rng.randint(0, 1 + len(words) // 8))})
    sets = [sorted(words) for words in {frozenset(words) for words in sets}]
    df = spark.createDataFrame(list(enumerate(sets)), "set long, words array<string>")
    likeness = lambda a, b: len({*a} & {*b}) / len({*a, *b})
    want = {(i, j): x for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2) if (x := likeness(a, b)) >= threshold}
    assert {(r.set_a, r.set_b): r.similarity for r in similar_sets(df, threshold).collect()} == pytest.approx(want)
    assert len(want) > 20 and candidate_pairs(df, threshold).count() < most


def test_coauthor_components_with_a_hot_author(spark):
    # Made-up works: author A000 is on most works; a few small groups and
    # solo authors stay apart; one work has a repeated author and one has none.
    rng = random.Random(3)
    works = [["A000", f"A{rng.randrange(1, 60):03d}"] for _ in range(80)]
    works += [["B1", "B2"], ["B2", "B3"], ["C1"], ["C2", "C2"], [], ["D1", None]]
    rows = [(i, "updated_date=2020-01-01", json.dumps({"id": f"W{i}", "authorships": [{"author": {"id": a}} for a in authors]}))
            for i, authors in enumerate(works)]
    wl = spark.createDataFrame(
        [(i, f, "part_0000.gz", 0, line) for i, f, line in rows],
        "line_id long, folder string, part_name string, line_no long, line string",
    )
    parent = {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for authors in works:
        ids = [a for a in authors if a is not None]
        for a in ids:
            parent.setdefault(a, a)
        for a in ids[1:]:
            ra, rb = find(ids[0]), find(a)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a in parent:
        members.setdefault(find(a), []).append(a)
    want = {a: (min(members[find(a)]), len(members[find(a)])) for a in parent}
    got = {r.author_id: (r.component, r.component_size) for r in coauthor_components(wl).collect()}
    assert got == want
