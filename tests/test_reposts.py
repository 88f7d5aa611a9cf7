"""Repost groups: connected components checked against a union-find.

Postings below are made up for the tests.
"""

from collections import Counter

from table_checks import sf_dir
from snapledger.operators.diff import active_rows
from snapledger.operators.reposts import membership_components, repost_groups, repost_memberships
from snapledger.sources import tables


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for item, grp in pairs:
        find(item)
        if grp in first:
            a, b = find(item), find(first[grp])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[grp] = item
    comps = {}
    for item in parent:
        comps.setdefault(find(item), set()).add(item)
    return {item: min(members) for members in comps.values() for item in members}


def _components(spark, pairs):
    df = spark.createDataFrame(pairs, "item string, grp string")
    return {r["item"]: r["component"] for r in membership_components(df).collect()}


def test_chain_and_hot_group(spark):
    chain = [(f"c{i:02d}", f"g{i}") for i in range(12)] + [(f"c{i + 1:02d}", f"g{i}") for i in range(12)]
    hot = [(f"h{i:03d}", "hot") for i in range(300)] + [("h299", "bridge"), ("z1", "bridge")]
    alone = [("q1", "solo")]
    pairs = chain + hot + alone
    got = _components(spark, pairs)
    assert got == _union_find(pairs)
    assert got["c12"] == "c00" and got["z1"] == "h000" and got["q1"] == "q1"


def test_memberships_of_real_postings_match_union_find(spark):
    active = active_rows(tables.jobs(spark, sf_dir("sf0.01")))
    pairs = [(r["item"], r["grp"]) for r in repost_memberships(active).collect()]
    assert _components(spark, pairs) == _union_find(pairs)


TEXT_A = ("Warehouse associate wanted for a busy distribution centre with day and night shifts "
          "forklift training provided and a full benefits package from the first day")
TEXT_B = ("Pastry cook to prepare breads cakes and desserts in a family bakery early mornings "
          "and weekends required experience with laminated doughs is an asset")


def test_repost_groups_links_by_key_and_by_near_copy(spark):
    rows = [
        # same title, issuer and location on two websites
        ("p1", "A", "u1", "Cook", "Acme", "Ottawa", TEXT_B + " one", 300),
        ("p2", "B", "u2", "Cook", "Acme", "Ottawa", "short unrelated text here", 100),
        # identical description, different titles: linked to p4 by text
        ("p3", "A", "u3", "Picker", "Zed", "Laval", TEXT_A, None),
        ("p4", "C", "u4", "Warehouse Worker", "Zed Inc", "Laval", TEXT_A, 200),
        # null title and location still form a key of their own
        ("p5", "A", "u5", None, "Nul", None, "first unrelated posting text", 5),
        ("p6", "B", "u6", None, "Nul", None, "second different posting words", 6),
        # unrelated posting
        ("p7", "A", "u7", "Driver", "Roll", "Hull", "deliver parcels around the city all week", 1),
    ]
    active = spark.createDataFrame(
        rows, "_id string, website string, url string, jobTitle string, issuer string, "
              "location string, description string, timestamp bigint")
    got = {r["_id"]: tuple(r)[1:] for r in repost_groups(active).collect()}
    assert got == {
        "p1": ("A", "u1", "p1", 2, 2, "p2"),
        "p2": ("B", "u2", "p1", 2, 2, "p2"),
        "p3": ("A", "u3", "p3", 2, 2, "p4"),
        "p4": ("C", "u4", "p3", 2, 2, "p4"),
        "p5": ("A", "u5", "p5", 2, 2, "p5"),
        "p6": ("B", "u6", "p5", 2, 2, "p5"),
    }
    sizes = Counter(v[3] for v in got.values())
    assert sizes == {2: 6}
