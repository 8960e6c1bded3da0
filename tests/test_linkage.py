"""Linking people with misspelt and missing details; all people are made up for the test."""

import random

from carelake.operators import linkage
from carelake.operators.linkage import NEAR, SAME, learn_weights
from carelake.plans.linkage import link_to_registry

COLUMNS = "first_name string, last_name string, gender string, dob string, address string"


def test_planted_typos_are_linked_and_strangers_are_not(spark):
    pick = random.Random(11)
    syllables = ["ba", "ren", "to", "mil", "sa", "kor", "vin", "del", "ho", "gar"]
    name = lambda n: "".join(pick.choices(syllables, k=n))
    firsts, lasts = [name(2) for _ in range(40)], [name(3) for _ in range(80)]

    def person():
        born = f"{pick.randint(1940, 2010)}-{pick.randint(1, 12):02}-{pick.randint(1, 28):02}"
        return [pick.choice(firsts), pick.choice(lasts), pick.choice(["male", "F", "female"]), born, f"{pick.randint(1, 99)} {name(2)} street"]

    def misspelt(text):
        at = pick.randrange(len(text))
        return text[:at] + pick.choice(["", "x", text[at] * 2]) + text[at + 1 :]

    people = [person() for _ in range(1_500)]
    outside = []
    for i, known in enumerate(people[:300] + [person() for _ in range(300)]):
        seen = list(known)
        seen[i % 2] = misspelt(seen[i % 2]).upper()
        seen[3 + pick.randrange(2)] = None
        outside.append((i, *seen))
    outside.append((999, None, None, None, None, None))
    registry = spark.createDataFrame([(i, *p) for i, p in enumerate(people)], f"patient_id long, {COLUMNS}")
    links = link_to_registry(spark.createDataFrame(outside, f"outside_id long, {COLUMNS}"), registry).collect()
    assert len(links) == 601
    assert sum(r.linked_id == r.outside_id for r in links if r.outside_id < 300) >= 285
    assert sum(r.linked_id is not None for r in links if r.outside_id >= 300) <= 6
    assert all((r.probability is None) == (r.linked_id is None) and 0.5 <= (r.probability or 1) <= 1 for r in links)


def test_rare_agreement_weighs_more():
    chance = {"rare": {0: 0.9989, NEAR: 0.001, SAME: 0.0001}, "common": {0: 0.5, NEAR: 0.001, SAME: 0.499}}
    patterns = [({"rare": SAME, "common": SAME}, 90), ({"rare": 0, "common": SAME}, 300), ({"rare": 0, "common": 0}, 400)]
    learned = learn_weights(patterns, chance, 1e5).by_outcome
    assert learned["rare"][SAME] > learned["common"][SAME] > 0 > learned["rare"][0]


def test_no_table_of_records_is_gathered_on_the_driver(spark, monkeypatch):
    people = spark.range(40).selectExpr("id", "'ana' AS first_name", "concat('lee', id) AS last_name", "'F' AS gender", "'2000-01-01' AS dob", "'1 a street' AS address")
    compared, outcomes = [], linkage._outcomes
    monkeypatch.setattr(linkage, "_outcomes", lambda pairs, fields: compared.append(pairs) or outcomes(pairs, fields))
    links = link_to_registry(people.withColumnRenamed("id", "outside_id"), people.withColumnRenamed("id", "patient_id"))
    assert len(compared) == 2  # candidates and chance pairs
    for frame in (*compared, links):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
