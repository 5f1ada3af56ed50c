"""Accounts that belong together by person, e-mail address or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.operators.components import connected_components
from marketstar.session import materialize

PERSON = "customer_unique_id"


def contact_groups(buyer_rows: DataFrame, contacts: DataFrame, most_persons: int = 5) -> DataFrame:
    """Group accounts linked through a person, an e-mail address or a phone number, directly or through others.

    An address or number of more than ``most_persons`` persons is a placeholder and links nobody.  ``group_id`` is the
    smallest account of the group.  Accounts without a person id count as a person each.
    """
    accounts = buyer_rows.select("customer_id", PERSON).distinct()
    first = accounts.groupBy(PERSON).agg(F.min("customer_id").alias("first"))
    # From here on a person is their first account, so that persons with many accounts add no links.
    persons = materialize(accounts.join(first, PERSON, "left").select("customer_id", F.coalesce(
        F.when(F.col(PERSON).isNotNull(), F.col("first")), "customer_id").alias("person")), "persons")
    kinds = F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("email_hash", "phone_hash")))
    used = (persons.join(contacts, "customer_id").select("person", F.explode(kinds).alias("contact"))
            .where("contact.value is not null").distinct())
    shared = (used.groupBy("contact").agg(F.min("person").alias("least"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n").between(2, most_persons)))
    groups = connected_components(used.join(shared, "contact").select("least", "person"))
    grouped = persons.join(groups, F.col("person") == F.col("id"), "left").select(
        "customer_id", F.coalesce("component", "person").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
