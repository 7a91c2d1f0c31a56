"""Recognising known customers in a list whose details are misspelt.

Two records are compared if their phones or e-mails differ by no more than one slip: a letter dropped, doubled, replaced or
swapped with its neighbour. Such texts become equal when each loses at most one letter, so an ordinary join finds them. A contact
that many customers share is joined together with the name, since on its own it cannot tell them apart.

The more customers there are, the more strangers have a similar phone or e-mail. A pair that is unlike in two details cannot be the
same customer, so the join itself leaves it out, by small signatures of the three details.

How much each agreement counts is learned without known matches. How often strangers agree is measured on random pairs, and how
often the same customer does by expectation-maximisation on the compared ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import pair_bits
from ordermill.session import stored

FIELDS = ["full_name", "email", "phone"]
# Edit distances 0, 1 and 2 are told apart; UNLIKE is any larger one, UNKNOWN a field that one side lacks.
UNLIKE, UNKNOWN = 3, 4
# A contact key that more known customers than this share is joined together with the name.
SHARED_BY = 200
# One edit changes at most four pairs of neighbouring characters, and with them as many bits of a signature.
BITS_PER_EDIT = 4
BITS = [f"{field}_bits" for field in FIELDS]
ROUNDS = 200


def _plain(column: str) -> Column:
    """Text without case and outer white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(column), r"^\s+|\s+$", ""), F.lit(""))


def _slips(text: Column) -> Column:
    """Hashes of ``text`` as it is and with each one of its characters left out; none for NULL."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.when(text.isNotNull(), F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter)))


def _contact_keys(people: DataFrame, id_column: str) -> DataFrame:
    """(id, name, signatures, key) for each phone and each e-mail name, the part before the @."""
    mailbox = F.substring_index("email", "@", 1)
    # The leading letter keeps phones and e-mails apart.
    kinds = [_slips(F.concat(F.lit("p"), "phone")), _slips(F.concat(F.lit("e"), mailbox))]
    keys = F.concat(*[F.coalesce(k, F.array().cast("array<bigint>")) for k in kinds])
    return people.select(id_column, "full_name", *BITS, F.explode(keys).alias("key"))


def _unlike_in_one_at_most(unlike: list[Column]) -> Column:
    """Whether no more than one of the conditions holds; an unknown one does not."""
    return sum(F.coalesce(c.cast("int"), F.lit(0)) for c in unlike) <= 1


def _candidates(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Different (record_id, customer_id) pairs with a contact in common, up to a slip on each side.

    Pairs whose signatures show that they are unlike in two details are left out.
    """
    a = _contact_keys(incoming, "record_id")
    b = _contact_keys(known, "customer_id").withColumnsRenamed({c: f"known_{c}" for c in BITS})
    alike = _unlike_in_one_at_most(
        [F.bit_count(F.col(c).bitwiseXOR(F.col(f"known_{c}"))) > BITS_PER_EDIT * (UNLIKE - 1) for c in BITS])
    shared = stored(b.groupBy("key").count().where(F.col("count") > SHARED_BY).select("key"), "shared_contacts")

    def with_name(rows: DataFrame) -> DataFrame:
        return rows.join(shared, "key", "left_semi").withColumn("name_key", F.explode(_slips(F.col("full_name"))))
    rare = a.join(b.drop("full_name").join(shared, "key", "left_anti"), "key")
    common = with_name(a).drop("full_name").join(with_name(b).drop("full_name"), ["key", "name_key"])
    pairs = [met.where(alike).select("record_id", "customer_id") for met in (rare, common)]
    return pairs[0].unionByName(pairs[1]).distinct()


def _likeness(field: str) -> Column:
    a, b = F.col(f"a_{field}"), F.col(f"b_{field}")
    edits = F.levenshtein(a, b, UNLIKE - 1)
    return (F.when(a.isNull() | b.isNull(), UNKNOWN).when(edits < 0, UNLIKE).otherwise(edits)).alias(field)


def _level_shares(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each field shows each level; one pair of each level is added, so that none becomes impossible."""
    sums = np.array([[weights[column == level].sum() for level in range(UNKNOWN)] for column in patterns.T]) + 1.0
    return sums / sums.sum(axis=1, keepdims=True)


def learn_odds(pairs: np.ndarray, strangers: np.ndarray, known: int) -> np.ndarray:
    """The odds that a pair with each pattern of likeness is the same customer.

    Rows are the likeness of each field and the number of pairs that show it: ``pairs`` of those compared, ``strangers`` of
    pairs drawn at random. Fields count as independent of each other, and one that is unknown says nothing.
    """
    levels, n = pairs[:, :-1], pairs[:, -1].astype(float)
    other = _level_shares(strangers[:, :-1], strangers[:, -1].astype(float))
    # The start: the same customer agrees in most fields. Any one of the known customers is as likely as the next.
    same = np.tile([0.3, 0.3, 0.3, 0.1], (levels.shape[1], 1))
    for _ in range(ROUNDS):
        odds = np.full(len(n), 1.0 / known)
        for f, column in enumerate(levels.T):
            seen = column != UNKNOWN
            odds[seen] *= same[f, column[seen]] / other[f, column[seen]]
        same = _level_shares(levels, n * odds / (1 + odds))
    return odds


def _compared(pairs: DataFrame, known: DataFrame, incoming: DataFrame) -> DataFrame:
    """The likeness of every field for (record_id, customer_id) pairs."""
    pairs = pairs.join(incoming.select("record_id", *[F.col(c).alias(f"a_{c}") for c in FIELDS]), "record_id")
    pairs = pairs.join(known.select("customer_id", *[F.col(c).alias(f"b_{c}") for c in FIELDS]), "customer_id")
    return pairs.select("record_id", "customer_id", *[_likeness(c) for c in FIELDS])


def _patterns(compared: DataFrame) -> np.ndarray:
    """The different patterns of likeness, 125 at most whatever the number of pairs, with their counts."""
    rows = compared.groupBy(*FIELDS).count().orderBy(*FIELDS).collect()
    return np.array([tuple(r) for r in rows], dtype=np.int64).reshape(-1, len(FIELDS) + 1)


def match_customers(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """The known customer that each record of ``incoming`` most probably is, with the probability.

    ``known`` has customer_id, ``incoming`` a unique record_id, and both full_name, email and phone. A record can be one
    customer only, so customers that fit equally well share the probability. Records without a customer above one half are
    left out, as are those without any contact.
    """
    sides = []
    for people, key in ((known, "customer_id"), (incoming, "record_id")):
        plain = people.where(F.col(key).isNotNull()).select(key, *[_plain(c).alias(c) for c in FIELDS])
        sides.append(stored(plain.withColumns({bits: pair_bits(c) for bits, c in zip(BITS, FIELDS)}), "people"))
    known, incoming = sides
    total = max(known.count(), 1)
    # About one random partner for each record.
    drawn = (incoming.select("record_id", F.pmod(F.xxhash64("record_id"), F.lit(total)).alias("draw"))
             .join(known.select("customer_id", F.pmod(F.xxhash64("customer_id"), F.lit(total)).alias("draw")), "draw"))
    pairs = _compared(_candidates(known, incoming), known, incoming)
    pairs = stored(pairs.where(_unlike_in_one_at_most([F.col(c) == UNLIKE for c in FIELDS])), "compared_pairs")
    patterns = _patterns(pairs)
    odds = learn_odds(patterns, _patterns(_compared(drawn.drop("draw"), known, incoming)), total)
    rows = [(*map(int, p[:-1]), float(o)) for p, o in zip(patterns, odds)]
    weights = known.sparkSession.createDataFrame(rows, ", ".join(f"{c} int" for c in FIELDS) + ", odds double")
    best = (pairs.join(F.broadcast(weights), FIELDS).groupBy("record_id")
            .agg(F.max(F.struct("odds", "customer_id")).alias("best"), F.sum("odds").alias("total")))
    chance = F.col("best.odds") / (1 + F.col("total"))
    return best.select("record_id", "best.customer_id", chance.alias("match_probability")).where(F.col("match_probability") > 0.5)
