import pytest
from pyspark.sql import functions as F

from tidewater.operators import lookups
from tidewater.plans import dimensions as dim


SPECIES = "id bigint, st_code string, scientific_name string, english_name string, isscaap int"
SYNONYMS = "id bigint, stock_id bigint, syn_3code string, syn_scientific_name string, syn_common_name string"


@pytest.fixture()
def hand_lookups(spark):
    species = spark.createDataFrame([
        (1, "AAA", "Alpha one", "A1", 30), (2, "BBB", "Beta two", "B2", 31),
        (3, "CCC", "Gamma three", "G3", 32), (4, "DDD", "Delta four", "D4", 33)], SPECIES)
    synonyms = spark.createDataFrame([
        (10, 2, "BBB", "Beta old", None), (11, 3, "CCX", "Gamma east", None),
        (12, 3, "CCY", "Gamma west", None), (13, 4, "DDD", "NA", None), (14, None, "ZZZ", "Zeta lost", None)],
        SYNONYMS)
    return species, synonyms


def test_lookup_row_counts_by_hand(hand_lookups):
    species, synonyms = hand_lookups
    assert lookups.species_view(species, synonyms).count() == 7
    assert lookups.code_lookup(species, synonyms).count() == 6
    assert lookups.name_lookup(species, synonyms).count() == 8
    assert lookups.name_lookup_by_code_change(species, synonyms).count() == 6
    assert lookups.alias_table(species, synonyms).count() == 9
    names = {r.name for r in lookups.name_lookup(species, synonyms).collect()}
    assert "Beta two" in names
    assert "Beta two" not in {r.name for r in lookups.name_lookup_by_code_change(species, synonyms).collect()}
    ccc = [r for r in lookups.code_lookup(species, synonyms).collect() if r.code == "CCC"]
    assert len(ccc) == 1 and ccc[0].stock_update_id is None


def brute_components(pairs):
    """Union-find over species sharing a key, computed in plain Python for comparison."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_key = {}
    for node, key in pairs:
        find(node)
        by_key.setdefault(key, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_second_area_load_adds_nothing(spark, sf001):
    from tidewater.sources.tables import Warehouse
    wh = Warehouse(spark, sf001)
    first = dim.new_areas(wh.landed_lines, wh.fishing_areas)
    ids = [r.id for r in first.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > wh.fishing_areas.agg(F.max("id")).first()[0]
    grown = wh.fishing_areas.unionByName(first)
    assert dim.new_areas(wh.landed_lines, grown).count() == 0
