"""Final master keys against a search from every key, on link graphs made up for the test."""

import random
from collections import defaultdict

import pytest

from chronoledger.operators.masterkeys import resolve_transitive
from chronoledger.schemas import COUNTERPARTY_LINKS


def expected(links):
    out = defaultdict(set)
    for a, b, src in links:
        if src == "MDMP" and b is not None and a != b:
            out[a].add(b)

    def hops_from(start):
        found, ahead, hops = {}, set(out[start]), 1
        while ahead:
            found |= dict.fromkeys(ahead, hops)
            ahead = {b for a in ahead for b in out.get(a, ())} - found.keys()
            hops += 1
        return found

    reach = {key: hops_from(key) for key in list(out)}
    on_cycle = {key for key, found in reach.items() if key in found}
    for key, found in reach.items():
        ends = [end for end in found if end not in reach]
        if on_cycle & {key, *found}:
            yield key, None, None, "cycle"
        else:
            yield (key, None, None, "ambiguous") if len(ends) > 1 else (key, ends[0], found[ends[0]], "resolved")


@pytest.mark.parametrize("seed", range(4))
def test_resolution_equals_a_search_from_every_key(spark, seed):
    r = random.Random(seed)
    names = r.sample(range(10**6), 400)
    # A long chain with a shortcut, a circle with a tail, and random links up and down a hierarchy.
    links = [(a, b, "MDMP") for a, b in zip(names[:99], names[1:100])] + [(names[20], names[60], "MDMP")]
    links += [(names[100 + i], names[100 + (i + 1) % 7], "MDMP") for i in range(7)] + [(names[120], names[103], "MDMP")]
    for _ in range(260):
        a, b = sorted(r.sample(range(130, 400), 2))
        links.append((names[a], names[b], "MDMP"))
    links += [(names[r.randrange(130, 400)], names[r.randrange(130, 400)], "MDMP") for _ in range(seed)]
    links += [(1, 1, "MDMP"), (2, None, "MDMP"), (3, 4, "mdmp"), links[0]]
    found = resolve_transitive(spark.createDataFrame(links, COUNTERPARTY_LINKS)).collect()
    rule = list(expected(links))
    assert {row[3] for row in rule} >= {"cycle", "ambiguous", "resolved"}
    assert sorted(map(tuple, found), key=str) == sorted(rule, key=str)


def test_no_links(spark):
    assert resolve_transitive(spark.createDataFrame([], COUNTERPARTY_LINKS)).count() == 0
