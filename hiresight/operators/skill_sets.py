"""Sets of skills whose holders are hired more often than others of their department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.schemas import HIRED
from hiresight.session import ensure_checkpoint_dir


def hired_skill_sets(candidates: DataFrame, percent: int = 5) -> DataFrame:
    """``department, skills, applicants, hired, lift`` of each set held by ``percent`` % of a department or more.

    ``lift`` is the hire rate of the holders over that of the whole department, NULL if it hired nobody.
    Sets grow by one skill a step, and only from sets that are common themselves, so the work ends with the
    longest common set, however long single lists of skills are. Applicants with equal skills are counted
    first and handled as one row.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    skills = F.array_sort(F.array_distinct(F.filter(
        F.transform(F.split(F.lower(F.coalesce("skills", F.lit(""))), ","), lambda skill: F.trim(skill)), lambda skill: skill != "")))
    alike = (candidates.groupBy(F.lower(F.trim("department")).alias("department"), skills.alias("rest"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("current_stage") == HIRED).alias("h")).checkpoint())
    totals = alike.groupBy("department").agg(F.sum("n").alias("everyone"), F.sum("h").alias("all_hired"))

    # Each row is a group of applicants with one set that they hold; ``rest`` are their skills after its last one.
    holders, common = alike.withColumn("held", F.array().cast("array<string>")), []
    while True:
        grown = holders.select("department", "n", "h", "held", "rest", F.posexplode("rest").alias("at", "skill")).select(
            "department", "n", "h", F.array_append("held", F.col("skill")).alias("held"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))
        counts = grown.groupBy("department", "held").agg(F.sum("n").alias("applicants"), F.sum("h").alias("hired"))
        common.append(counts.join(totals, "department").where(100 * F.col("applicants") >= percent * F.col("everyone")).checkpoint())
        if common[-1].isEmpty():
            break
        holders = grown.join(common[-1].select("department", "held"), ["department", "held"], "left_semi").checkpoint()

    found = common[0]
    for longer in common[1:]:
        found = found.unionByName(longer)
    rate, overall = F.col("hired") / F.col("applicants"), F.col("all_hired") / F.col("everyone")
    return found.select("department", F.array_join("held", ", ").alias("skills"), "applicants", "hired",
                        F.try_divide(rate, overall).alias("lift"))
