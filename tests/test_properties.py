"""Property tests: the column rules agree with plain-Python statements of them."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from grimoire.functions import fields
from grimoire.operators import finder

# Texts built from the characters that matter to the rules.
ALPHABET = st.sampled_from(list("sorcer/wizad 0123456789,VSMDFRabc()") + ["sorcerer/wizard ", "Sorcerer/Wizard "])
TEXTS = st.lists(ALPHABET, max_size=12).map("".join)


def level_rule(text):
    if text is None:
        return None
    m = re.search(r"sorcerer/wizard ([0-9])", text)
    if m:
        return int(m.group(1))
    runs = [int(r) for r in re.findall(r"[0-9]+", text) if int(r) < 2**63]
    return min(runs) if runs else None


def components_rule(text):
    if text is None:
        return None
    out = []
    for piece in text.split(","):
        m = re.search(r"[A-Z]+(?:/[A-Z]+)?", piece)
        if m:
            out.append(m.group(0))
    return out


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXTS), min_size=1, max_size=30))
def test_field_rules_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        fields.class_flag("t"), fields.class_level("t"), fields.component_tokens("t")
    ).collect()
    for t, row in zip(texts, got):
        assert row[0] == (t is not None and "sorcerer/wizard" in t)
        assert row[1] == level_rule(t)
        assert row[2] == components_rule(t)


RECORD = st.tuples(
    st.one_of(st.none(), st.booleans()),
    st.one_of(st.none(), st.integers(-2, 9)),
    st.one_of(st.none(), st.lists(st.sampled_from(["V", "S", "V/DF", "v", "M/DF", "SV"]), max_size=3)),
)


@SETTINGS
@given(st.lists(RECORD, max_size=40))
def test_exact_finder_is_within_contains_finder(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "id long, is_wizard boolean, level long, components array<string>"
    )
    exact = {r.id for r in finder.find(df, mode="exact").collect()}
    contains = {r.id for r in finder.find(df, mode="contains").collect()}
    assert exact <= contains
    for i, (w, lv, comps) in enumerate(rows):
        keep = w is True and lv is not None and lv <= 4 and comps is not None and len(comps) == 1
        assert (i in exact) == (keep and comps[0] == "V")
        assert (i in contains) == (keep and "V" in comps[0])


NAMES = st.sampled_from(list("ABCDEFG"))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.dictionaries(NAMES, st.lists(NAMES, min_size=1, max_size=4), min_size=1, max_size=6), st.integers(1, 6))
def test_pagerank_conserves_rank_without_leaks(spark, lists, steps):
    # Every page links somewhere and every target is declared: no mass is lost.
    from grimoire.operators import graph as pr

    declared = set(lists)
    lists = {k: [t if t in declared else k for t in v] for k, v in lists.items()}
    g = spark.createDataFrame(list(lists.items()), "name string, adjlist array<string>")
    ranks = {r.name: r.rank for r in pr.pagerank(g, steps=steps).collect()}
    assert set(ranks) == declared
    assert abs(sum(ranks.values()) - len(declared)) < 1e-9
    assert min(ranks.values()) >= 0.15 - 1e-12


JSON_ROWS = st.lists(
    st.tuples(
        st.integers(0, 50),
        st.one_of(st.none(), st.text(max_size=8)),
        st.booleans(),
        st.one_of(st.none(), st.integers(0, 9)),
        st.booleans(),
        st.one_of(st.none(), st.lists(st.sampled_from(["V", "S", "M/DF", ""]), max_size=3)),
        st.text(max_size=20),
    ),
    max_size=25,
)
