"""Firm identifier groups against a union-find over the same firms."""

import pytest

from tablefeed.functions.cells import UNICODE_WHITESPACE
from tablefeed.plans import firms
from tablefeed.sources.tables import read_table


def union_find_groups(rows):
    parent = {g: g for g, _, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for g, tic, cusip in rows:
        ids = []
        if tic is not None and tic.strip(UNICODE_WHITESPACE):
            ids.append(("tic", tic.strip(UNICODE_WHITESPACE)))
        if cusip is not None and cusip.strip(UNICODE_WHITESPACE):
            ids.append(("issuer", cusip.strip(UNICODE_WHITESPACE)[:6]))
        for i in ids:
            if i in owner:
                a, b = find(owner[i]), find(g)
                parent[max(a, b)] = min(a, b)
            else:
                owner[i] = g
    comp = {g: find(g) for g in parent}
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {g: (min(x for x in comp if comp[x] == r), sizes[r]) for g, r in comp.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_groups_match_union_find(spark, data_dir, sf):
    folder = str(data_dir / sf)
    rows = [(r.gvkey, r.tic, r.cusip) for r in read_table(spark, folder, "firms").collect() if r.gvkey is not None]
    want = union_find_groups(rows)
    got = {r.gvkey: (r.group_id, r.group_size) for r in firms.firm_identifier_groups(spark, folder).collect()}
    assert got == want


def test_chained_links(spark):
    # Made up for the test: 1-2 share a ticker, 2-3 an issuer code, 4 is alone, 5 has only blanks.
    df = spark.createDataFrame([
        (3, "CCC", "123456AB7"), (1, "AAA", "999999AA1"), (2, " AAA", "123456XY9 "),
        (4, "DDD", None), (5, " ", "  "),
    ], "gvkey bigint, tic string, cusip string")
    from tablefeed.operators.components import components
    got = {r.gvkey: (r.group_id, r.group_size)
           for r in components(df.select("gvkey"), firms.identifier_links(df), "gvkey").collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_chain_of_any_length(spark):
    # Made up for the test: firm i shares an identifier with firm i + 1, in two chains of 700 and 300 firms.
    from tablefeed.operators.components import components
    ids = [(i * 37) % 1009 for i in range(1000)]
    links = [(ids[i], f"x{i // 2}") for i in range(1000)]
    links += [(ids[i], f"y{(i + 1) // 2}") for i in range(1000) if i != 700]
    df = spark.createDataFrame(links, "gvkey bigint, ident string")
    got = {r.gvkey: (r.group_id, r.group_size) for r in components(df.select("gvkey"), df, "gvkey").collect()}
    want = {i: (min(part), len(part)) for part in (ids[:700], ids[700:]) for i in part}
    assert got == want
