"""Links from the JSON staff exports, which carry no employee number, to the staff table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.similarity import similar_texts
from tablekit.plans.hr_exports import HR_SCAN_SQL, hr_json, staff_records
from tablekit.session import read_table

# Least similarity of two names that may be the same person's.
LEAST_SIMILARITY = 0.6


def plain_name(name: Column) -> Column:
    """A name in lower case, without spaces around it and with single spaces inside."""
    return F.regexp_replace(F.trim(F.lower(name)), " +", " ")


def link_staff(records: DataFrame, staff: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Every record with the greatest ``similarity`` of its name to a staff name, and the employee it stands for.

    ``n_best`` counts the employees whose names are that similar. If there are
    several, ``empno`` is the only one of them in the record's department. It is
    null where a link would be a guess. Each distinct name is compared once.
    """
    named = records.withColumn("name", plain_name(F.col("name")))
    people = staff.select("empno", F.col("deptno").cast("bigint").alias("dep_id"), plain_name(F.col("ename")).alias("name"))
    pairs = similar_texts(named, people, "name", least)
    most_similar = Window.partitionBy("left_text").orderBy(F.desc("similarity"))
    # The two lookups below share this shuffle for the join with the staff; otherwise each would compare all names.
    best = pairs.withColumn("place", F.rank().over(most_similar)).where("place = 1").drop("place").repartition("right_text")
    rows = best.join(people, F.col("right_text") == F.col("name")).select(
        F.col("left_text").alias("name"), "similarity", "dep_id", "empno"
    )
    per_department = rows.groupBy("name", "similarity", "dep_id").agg(F.count("*").alias("n"), F.min("empno").alias("empno"))
    per_name = per_department.groupBy("name", "similarity").agg(F.sum("n").alias("n_best"), F.min("empno").alias("only"))
    namesakes = per_department.where("n = 1").select("name", "dep_id", F.col("empno").alias("of_department"))
    found = named.join(per_name, "name", "left").join(namesakes, ["name", "dep_id"], "left")
    empno = F.when(F.col("n_best") == 1, F.col("only")).otherwise(F.col("of_department"))
    return found.select("file_name", "line_no", "pos", empno.alias("empno"), "similarity", F.coalesce("n_best", F.lit(0)).alias("n_best"))


def hr_json_staff_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link every staff object of the JSON exports to the staff table."""
    return link_staff(staff_records(hr_json(spark, data_dir)), read_table(spark, data_dir, "staff"))


def _plain(name: str) -> str:
    return f"regexp_replace(trim(lower(replace({name}, 'İ', 'i̇')), ' '), ' +', ' ', 'g')"


STAFF_LINKS_SQL = f"""
WITH objects AS (SELECT file_name, line_no, pos, dep_id, {_plain('name')} AS name FROM ({HR_SCAN_SQL})),
people AS (SELECT empno, deptno, {_plain('ename')} AS name FROM staff),
names AS (SELECT name, list_distinct(list_transform(range(1, length(name)), lambda i: substr(name, i, 2))) AS parts
          FROM (SELECT name FROM objects UNION SELECT name FROM people) WHERE length(name) > 1),
pairs AS (SELECT a.name AS left_name, b.name AS right_name,
                 len(list_intersect(a.parts, b.parts)) / len(list_distinct(a.parts || b.parts)) AS similarity
          FROM names a, names b
          WHERE a.name IN (SELECT name FROM objects) AND b.name IN (SELECT name FROM people)),
best AS (SELECT left_name, empno, deptno, similarity FROM pairs JOIN people ON name = right_name WHERE similarity >= {LEAST_SIMILARITY}
         QUALIFY similarity = max(similarity) OVER (PARTITION BY left_name))
SELECT file_name, line_no, pos,
       CASE WHEN count(empno) = 1 THEN min(empno) WHEN count_if(deptno = dep_id) = 1 THEN min(empno) FILTER (deptno = dep_id) END AS empno,
       max(similarity) AS similarity, count(empno) AS n_best
FROM objects LEFT JOIN best ON left_name = name GROUP BY file_name, line_no, pos
"""
