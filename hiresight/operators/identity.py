"""Who is who among applicants: applications that share contact data belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.graph import connected_components
from hiresight.operators.skew import join_facts


def contact_keys(candidates: DataFrame) -> DataFrame:
    """``id, contact``: each applicant's email (trimmed, lower case) and phone (digits only), if any."""
    email, phone = F.lower(F.trim("email")), F.regexp_replace("phone", "[^0-9]", "")
    contacts = F.array(F.when(email != "", F.concat(F.lit("email:"), email)), F.when(phone != "", F.concat(F.lit("phone:"), phone)))
    return candidates.select("id", F.explode(F.array_compact(contacts)).alias("contact"))


def resolve_applicants(candidates: DataFrame) -> DataFrame:
    """The person behind every application: ``id, person_id, applications``.

    Applicants with a common email or phone are one person, over any number of steps; ``person_id`` is the
    smallest id among them. A contact links each of its applicants to its first one only, so a phone that
    thousands share gives thousands of links, not millions.
    """
    contacts = contact_keys(candidates)
    first = contacts.groupBy("contact").agg(F.min("id").alias("first_id"))
    links = join_facts(contacts, first, "contact").select(F.col("first_id").alias("a"), F.col("id").alias("b"))
    people = (candidates.select("id").join(connected_components(links).withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("component", "id").alias("person_id")))
    counts = people.groupBy("person_id").agg(F.count("*").alias("applications"))
    return join_facts(people, counts, "person_id").select("id", "person_id", "applications")
