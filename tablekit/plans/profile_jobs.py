"""Jobs over the student profile store, a wide-column table of cells.

``profile_cells`` is a scan of the store (every version of every cell) and
``profile_puts`` a batch of puts for it. The jobs resolve visible versions,
reshape cells into rows or maps, apply puts, stage sorted files for bulk
loading and load them, and choose region split points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.cells import (
    CELL_COLUMNS,
    attach_cells,
    bulk_load,
    cell_counts,
    cell_versions,
    cells_to_map,
    cells_to_rows,
    export_sorted,
    latest_cells,
    newest_export,
    read_cells,
    read_loaded,
    read_staged,
    split_changes,
    split_points,
    upsert_cells,
)
from tablekit.session import new_run_dir, read_table, table_path, unique_name

# Split keys of the staging export: three key ranges.
EXPORT_SPLIT_KEYS = ["s020000000500", "s020000005000"]

# Number of key ranges the region split points divide the store into.
REGION_COUNT = 16

# Qualifiers of the info family that the read-back turns into columns.
PROFILE_COLUMNS = ["name", "age", "sex"]


def profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_cells").select(*CELL_COLUMNS)


def profile_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_puts").select(*CELL_COLUMNS)


_LATEST = """(SELECT rowkey, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, value DESC) AS rn
  FROM {src}) WHERE rn = 1)"""


def latest_profile_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible version of every cell in the store."""
    return latest_cells(profile_cells(spark, data_dir))


LATEST_CELLS_SQL = "SELECT * FROM " + _LATEST.format(src="profile_cells")


def profile_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells present under each row key, all families."""
    return cell_counts(profile_cells(spark, data_dir))


CELL_COUNTS_SQL = """
SELECT rowkey, count(*) AS n FROM (SELECT DISTINCT rowkey, family, qualifier FROM profile_cells)
GROUP BY rowkey
"""


def profile_cells_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's visible info cells as one qualifier -> value map."""
    return cells_to_map(profile_cells(spark, data_dir), family="info")


CELLS_TO_MAP_SQL = f"""
SELECT rowkey, map_from_entries(list(struct_pack(k := qualifier, v := value))) AS entries
FROM {_LATEST.format(src="profile_cells")} WHERE family = 'info' GROUP BY rowkey
"""


def decode_profiles(cells: DataFrame) -> DataFrame:
    """Visible info cells as one row per row key, matched by qualifier name."""
    return cells_to_rows(cells, PROFILE_COLUMNS, family="info")


def profile_table_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the store once, decode info cells into rows and query them with SQL.

    The decoded rows are written to shared storage behind a view, so later
    statements on the view don't scan the store again.
    """
    view, decoded = unique_name("profiles"), new_run_dir(spark, "profile-rows")
    decode_profiles(profile_cells(spark, data_dir)).write.mode("errorifexists").parquet(decoded)
    spark.read.parquet(decoded).createOrReplaceTempView(view)
    return spark.sql(f"SELECT rowkey, name, age, sex FROM {view}")


PROFILE_READBACK_SQL = f"""
SELECT rowkey, max(CASE WHEN qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN qualifier = 'age' THEN value END) AS age,
       max(CASE WHEN qualifier = 'sex' THEN value END) AS sex
FROM {_LATEST.format(src="profile_cells")} WHERE family = 'info' GROUP BY rowkey
"""


def profile_put_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch of puts and write the merged store to a new location."""
    merged = upsert_cells(profile_cells(spark, data_dir), profile_puts(spark, data_dir))
    target = new_run_dir(spark, "profile-merged")
    merged.write.mode("errorifexists").parquet(target)
    return read_cells(spark, target)


PUT_MERGE_SQL = """
SELECT rowkey, family, qualifier, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY rowkey, family, qualifier
                               ORDER BY ts DESC, is_put DESC, value DESC) AS rn
  FROM (SELECT *, 0 AS is_put FROM profile_cells UNION ALL SELECT *, 1 AS is_put FROM profile_puts))
WHERE rn = 1
"""


def profile_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the cells as sorted files over three key ranges and read the live export back."""
    staging_root = new_run_dir(spark, "profile-staging")
    export_sorted(profile_cells(spark, data_dir), staging_root, split_keys=EXPORT_SPLIT_KEYS)
    return read_staged(spark, newest_export(spark, staging_root)).select("range_id", *CELL_COLUMNS)


SORTED_EXPORT_SQL = f"""
SELECT CAST((rowkey >= '{EXPORT_SPLIT_KEYS[0]}')::INTEGER + (rowkey >= '{EXPORT_SPLIT_KEYS[1]}')::INTEGER
            AS INTEGER) AS range_id, rowkey, family, qualifier, ts, value
FROM profile_cells
"""


def profile_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged puts into the stored profile table; scan the result.

    The puts are loaded only after their staging succeeded. The store's own
    files are taken in as they are, and neither copied nor rewritten.
    """
    run = new_run_dir(spark, "profile-bulk")
    attach_cells(spark, table_path(data_dir, "profile_cells"), f"{run}/table")
    staged = export_sorted(profile_puts(spark, data_dir), f"{run}/staging", split_keys=EXPORT_SPLIT_KEYS)
    bulk_load(spark, staged, f"{run}/table")
    return latest_cells(read_loaded(spark, f"{run}/table"))


BULK_LOAD_SQL = "SELECT * FROM " + _LATEST.format(
    src="(SELECT * FROM profile_cells UNION ALL SELECT * FROM profile_puts)"
)


def profile_cell_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every cell, newest first."""
    return cell_versions(profile_cells(spark, data_dir))


CELL_VERSIONS_SQL = """
SELECT rowkey, family, qualifier,
       CAST(row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, value DESC) AS INTEGER)
         AS version_rank, ts, value
FROM (SELECT DISTINCT * FROM profile_cells)
"""


def profile_region_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen row keys dividing the visible cells into sixteen even ranges."""
    return split_points(profile_cells(spark, data_dir), REGION_COUNT)


def profile_region_split_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the batch of puts moves the region split points, and the cells that each region loses and gains."""
    return split_changes(profile_cells(spark, data_dir), profile_puts(spark, data_dir), REGION_COUNT)


# Student numbers in legacy row keys (ts57) count from here. New keys have them in full (s020000000057).
FIRST_STUDENT = 20_000_000_000
STUDENT_DIGITS = 12


def padded_keys(cells: DataFrame) -> DataFrame:
    """Cells with legacy row keys rewritten in the padded form, each version once.

    A student's cells then lie under one key, whichever form they had. Fails
    on a number with more digits than the padded form has.
    """
    legacy = F.regexp_extract("rowkey", r"\Ats([0-9]+)\z", 1)
    number = legacy.try_cast("decimal(38,0)") + FIRST_STUDENT
    too_long = F.raise_error(F.concat(F.lit("student number too long: "), "rowkey")).cast("string")
    padded = F.concat(F.lit("s"), F.lpad(number.cast("string"), STUDENT_DIGITS, "0"))
    fits = F.coalesce(number < 10**STUDENT_DIGITS, F.lit(False))
    key = F.when(legacy == "", F.col("rowkey")).when(fits, padded).otherwise(too_long)
    return cells.withColumn("rowkey", key).distinct()


def profile_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store with padded row keys, and all its versions, to a new location."""
    target = new_run_dir(spark, "profile-keys")
    padded_keys(profile_cells(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return read_cells(spark, target)


KEY_MIGRATION_SQL = f"""
SELECT DISTINCT CASE WHEN regexp_full_match(rowkey, 'ts[0-9]+')
    THEN 's' || lpad(CAST(CAST(substr(rowkey, 3) AS HUGEINT) + {FIRST_STUDENT} AS VARCHAR), {STUDENT_DIGITS}, '0')
    ELSE rowkey END AS rowkey, family, qualifier, ts, value
FROM profile_cells
"""


# A student's key, its typed columns, and the spellings of a sex that count.
STUDENT_KEY = r"\As[0-9]{12}\z"
STUDENT_COLUMNS = ["name", "age", "sex", "city", "email", "phone"]
SEXES = {"M": ["man", "men", "male", "m"], "F": ["woman", "women", "female", "f"]}


def student_records(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """One typed row per student with info cells, after the puts, whichever form the student's row keys had.

    An age is one to three digits, with or without ``.0``. An unusable value
    gives null; an older version never takes its place.
    """
    visible = upsert_cells(padded_keys(cells), padded_keys(puts)).where(F.col("rowkey").rlike(STUDENT_KEY))
    rows = cells_to_rows(visible, STUDENT_COLUMNS, family="info")
    sex = F.lower(F.trim("sex"))
    age = F.regexp_extract(F.trim("age"), r"\A([0-9]{1,3})(\.0)?\z", 1)
    typed = rows.withColumns({"age": age.try_cast("int"), "sex": F.when(sex.isin(SEXES["M"]), "M").when(sex.isin(SEXES["F"]), "F")})
    return typed.select(F.substring("rowkey", 2, STUDENT_DIGITS).cast("bigint").alias("sno"), *STUDENT_COLUMNS)


def student_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profile store, with the batch of puts, as a clean table of students."""
    target = new_run_dir(spark, "students")
    student_records(profile_cells(spark, data_dir), profile_puts(spark, data_dir)).write.parquet(target)
    return spark.read.parquet(target)


_MIGRATED = f"""SELECT DISTINCT CASE WHEN regexp_full_match(rowkey, 'ts[0-9]+')
    THEN 's' || lpad(CAST(CAST(substr(rowkey, 3) AS HUGEINT) + {FIRST_STUDENT} AS VARCHAR), {STUDENT_DIGITS}, '0')
    ELSE rowkey END AS rowkey, family, qualifier, ts, value"""

STUDENT_SQL = f"""
WITH visible AS (
  SELECT * FROM (SELECT *, 0 AS is_put FROM ({_MIGRATED} FROM profile_cells) UNION ALL SELECT *, 1 FROM ({_MIGRATED} FROM profile_puts))
  QUALIFY row_number() OVER (PARTITION BY rowkey, family, qualifier ORDER BY ts DESC, is_put DESC, value DESC) = 1),
wide AS (SELECT rowkey, {", ".join(f"max(value) FILTER (qualifier = '{c}') AS {c}" for c in STUDENT_COLUMNS)}
         FROM visible WHERE family = 'info' AND regexp_full_match(rowkey, 's[0-9]{{12}}') GROUP BY rowkey)
SELECT CAST(substr(rowkey, 2) AS BIGINT) AS sno, name,
       CASE WHEN regexp_full_match(trim(age, ' '), '[0-9]{{1,3}}([.]0)?') THEN CAST(CAST(trim(age, ' ') AS DOUBLE) AS INTEGER) END AS age,
       CASE WHEN lower(trim(sex, ' ')) IN ('man', 'men', 'male', 'm') THEN 'M'
            WHEN lower(trim(sex, ' ')) IN ('woman', 'women', 'female', 'f') THEN 'F' END AS sex, city, email, phone
FROM wide
"""
