"""Person records that are probably one human entered twice.

Both joins on keys ask for a sort-merge join: the planner sizes a side by its
source, without the many keys of each row, and might broadcast it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachledger import config
from coachledger.functions.text import match_key, text_in
from coachledger.operators.pieces import staged
from coachledger.operators.similarity import chunk_keys, deletion_keys, probe_keys

# How many characters may differ between two names, and between two addresses.
NAME_EDITS = 2
ADDRESS_EDITS = 3


def near_names(names: DataFrame) -> DataFrame:
    """(name, other, name_distance): every two different names within ``NAME_EDITS``, once, the smaller first."""
    keyed = names.select("name", F.explode(deletion_keys(F.col("name"), NAME_EDITS)).alias("key"))
    others = keyed.withColumnRenamed("name", "other")
    distance = F.levenshtein("name", "other", NAME_EDITS)
    met = keyed.join(others.hint("merge"), "key").where(F.col("name") < F.col("other"))
    return met.withColumn("name_distance", distance).where(F.col("name_distance") >= 0).drop("key").distinct()


def near_duplicate_persons(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every two persons with nearly equal names and e-mail addresses, with both distances, for review before merging.

    Names are compared once each, however many persons share them. The holders of
    two near names, or of one name, then meet only where their addresses share a
    chunk, so those of a common name are not all compared with each other.
    """
    named = t["person"].select("PersonId", F.concat_ws(" ", match_key("FirstName"), match_key("LastName")).alias("name"), "FirstName", "LastName")
    contacts = t["contact_method"].where(text_in("ContactTypeId", config.ATTRIBUTION_EMAIL_TYPES) & F.col("ContactValue").isNotNull())
    addresses = contacts.select("PersonId", match_key("ContactValue").alias("address"))
    held = named.dropna().select("PersonId", "name").join(addresses, "PersonId").distinct()
    held = staged(held, "named-addresses")

    names = held.groupBy("name").agg(F.count(F.lit(1)).alias("holders"))
    same = names.where(F.col("holders") > 1).select("name", F.col("name").alias("other"), F.lit(0).alias("name_distance"))
    pairs = near_names(names.select("name")).unionByName(same)

    chunked = held.join(pairs, "name").withColumn("key", F.explode(chunk_keys(F.col("address"), ADDRESS_EDITS)))
    probes = held.select(F.col("PersonId").alias("other_id"), F.col("name").alias("other"), F.col("address").alias("other_address"))
    probes = probes.withColumn("key", F.explode(probe_keys(F.col("other_address"), ADDRESS_EDITS)))
    once = (F.col("PersonId") < F.col("other_id")) | ((F.col("PersonId") > F.col("other_id")) & (F.col("name") != F.col("other")))
    met = chunked.join(probes.hint("merge"), ["other", "key"]).where(once)
    met = met.withColumn("address_distance", F.levenshtein("address", "other_address", ADDRESS_EDITS)).where(F.col("address_distance") >= 0)
    ends = [F.least("PersonId", "other_id").alias("PersonId"), F.greatest("PersonId", "other_id").alias("other_person_id")]
    return met.groupBy(*ends).agg(*[F.min(c).cast("bigint").alias(c) for c in ("name_distance", "address_distance")])
