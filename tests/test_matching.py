"""Only pairs that can be the same customer are compared, however many strangers have similar contacts."""

from ordermill.operators import matching

# Made up for the test: names without common parts.
NAMES = ["Quentin Abara", "Wiebke Solheim", "Tomás Iglesias", "Phuong Ly", "Agnieszka Wrona", "Dmitri Kovalchuk", "Hanna Berg",
         "Olufemi Johnson", "Sakura Endo", "Giulia Ferretti"]


def test_similar_phones_of_strangers_are_not_compared(spark, monkeypatch):
    # Made up for the test: the phones differ in one or two digits, nothing else is alike.
    people = [(f"C{i}", name, f"{name.split()[1].lower()}@{name.split()[0].lower()}.example", f"09012345{i}7")
              for i, name in enumerate(NAMES)]
    known = spark.createDataFrame(people, "customer_id string, full_name string, email string, phone string")
    compared, learn = [], matching.learn_odds
    monkeypatch.setattr(matching, "learn_odds", lambda pairs, *rest: compared.append(pairs[:, -1].sum()) or learn(pairs, *rest))
    found = matching.match_customers(known, known.withColumnRenamed("customer_id", "record_id")).collect()
    assert compared == [len(people)]
    assert all(r.record_id == r.customer_id for r in found)
