"""Paths and importance of pages, and identities, against plain statements of each."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickscope.operators.graphs import connected_groups, link_importance
from clickscope.operators.timeline import with_previous
from clickscope.plans import page_paths as P
from clickscope.plans import visitors as V


def _visits(data_dir, spark):
    """Urls of every visit in order, with empty ones left out."""
    views = defaultdict(set)
    for (line,) in spark.read.parquet(f"{data_dir}/track_log.parquet").select("line").collect():
        fields = line.rstrip("\t").split("\t")
        try:
            time = datetime.datetime.strptime(fields[17][:19], "%Y-%m-%d %H:%M:%S")
        except (IndexError, ValueError):
            continue
        views[fields[5]].add((time, fields[1]))
    visits = []
    for seen in views.values():
        last = None
        for time, url in sorted(seen):
            if last is None or time - last > datetime.timedelta(minutes=30):
                visits.append([])
            visits[-1].extend([url] if url else [])
            last = time
    return visits


def _plain_paths(visits, min_share):
    """Grow each path by every page, one path at a time."""
    visits = [[u for i, u in enumerate(v) if i == 0 or v[i - 1] != u] for v in visits]
    found = {}

    def grow(path, ends):
        firsts = defaultdict(dict)
        for visit, end in ends.items():
            for i in range(len(visits[visit]) - 1, end, -1):
                firsts[visits[visit][i]][visit] = i
        for url, places in firsts.items():
            if len(places) / len(visits) >= min_share:
                if path:
                    found[(*path, url)] = len(places)
                grow((*path, url), places)

    grow((), {i: -1 for i in range(len(visits))})
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_paths(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    visits = _visits(data_dir, spark)
    got = P.frequent_page_paths_job(spark, data_dir)
    assert got.columns == ["path", "visits", "share"]
    want = _plain_paths(visits, 0.01)
    assert want and {tuple(r.path): (r.visits, r.share) for r in got.collect()} == {p: (n, n / len(visits)) for p, n in want.items()}


def test_long_paths_with_repeated_pages(spark):
    # Made-up visits over many hours, one of them far longer than the rest.
    draw, start = random.Random(5), datetime.datetime(2026, 3, 1)
    visits = [[draw.choice("abc") for _ in range(size)] for size in (400, 9, 8, 8, 7, 6, 5, 1)]
    views = [(f"g{i}", start + datetime.timedelta(minutes=9 * at), url) for i, v in enumerate(visits) for at, url in enumerate(v)]
    df = spark.createDataFrame(views * 2, "guid string, time timestamp, url string")
    got = P.frequent_paths(P.pages_in_visits(df, V.visit_sessions(df)), len(visits), 0.5)
    want = _plain_paths(visits, 0.5)
    assert max(map(len, want)) > 3 and {tuple(r.path): r.visits for r in got.collect()} == want


def _solved(urls, moves, damping=0.85):
    at = {url: i for i, url in enumerate(urls)}
    walk = np.zeros((len(urls), len(urls)))
    for (source, target), n in moves.items():
        walk[at[target], at[source]] = n
    leaving = walk.sum(axis=0)
    walk = np.where(leaving > 0, walk / np.maximum(leaving, 1), 1 / len(urls))
    return dict(zip(urls, np.linalg.solve(np.eye(len(urls)) - damping * walk, np.full(len(urls), (1 - damping) / len(urls)))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_importance(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    visits = _visits(data_dir, spark)
    moves = Counter((a, b) for v in visits for a, b in zip(v, v[1:]) if a != b)
    want = _solved(sorted({u for v in visits for u in v}), moves)
    moves_in, moves_out = Counter(), Counter()
    for (source, target), n in moves.items():
        moves_out[source] += n
        moves_in[target] += n
    got = P.page_importance_job(spark, data_dir)
    assert got.columns == ["url", "importance", "moves_in", "moves_out"]
    rows = got.collect()
    assert {r.url: (r.moves_in, r.moves_out) for r in rows} == {u: (moves_in[u], moves_out[u]) for u in want}
    assert all(abs(r.importance / want[r.url] - 1) < 2e-4 for r in rows)
    assert abs(sum(r.importance for r in rows) - 1) < 1e-9


@pytest.mark.parametrize(
    "links",
    [
        {},  # nobody moves
        {("a", "b"): 1, ("b", "c"): 2, ("c", "d"): 1},  # a line
        {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 5, ("d", "a"): 1},  # to and fro, with nothing leading to c and d
    ],
)
def test_importance_of_small_graphs(spark, links):
    nodes = spark.createDataFrame([(c,) for c in "abcd"], "id string")
    table = spark.createDataFrame([(*k, n) for k, n in links.items()], "source string, target string, n bigint")
    want = _solved("abcd", links)
    assert all(abs(r.importance / want[r.id] - 1) < 0.01 for r in link_importance(nodes, table, tolerance=0.01).collect())
    assert link_importance(nodes.where("false"), table).isEmpty()


def test_groups_of_long_chains(spark):
    ids = list(range(300))
    random.Random(6).shuffle(ids)
    links = list(zip(ids, ids[1:])) + [(1000, i) for i in range(1001, 1100)] + [(2000, 2000), (None, 5)]
    got = connected_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert {r.id: r.group for r in got if r.id != r.group} == {i: 0 for i in range(1, 300)} | {i: 1000 for i in range(1001, 1100)}


def test_shared_accounts_make_one_person(spark):
    used = [("g3", "x"), ("g2", "x"), ("g2", "y"), ("g1", "y"), ("g4", None), ("g5", "z"), ("g5", None)]
    got = V.visitor_identities(spark.createDataFrame(used, "guid string, account string")).collect()
    assert {tuple(r) for r in got} == {
        ("g1", "g1", 3, 2), ("g2", "g1", 3, 2), ("g3", "g1", 3, 2), ("g4", "g4", 1, 0), ("g5", "g5", 1, 1),
    }


def test_previous_rows_across_blocks(spark):
    draw, start = random.Random(7), datetime.datetime(2026, 3, 1)
    rows = {(draw.choice("xy"), start + datetime.timedelta(minutes=draw.randrange(600)), draw.randrange(3)) for _ in range(200)}
    got = with_previous(spark.createDataFrame(list(rows), "k string, at timestamp, n int"), ["k"], ["at", "n"])
    want = {}
    for key in "xy":
        line = sorted(r for r in rows if r[0] == key)
        want |= {row: before and before[1:] for before, row in zip([None, *line], line)}
    assert {(r.k, r.at, r.n): r.before and tuple(r.before) for r in got.collect()} == want
