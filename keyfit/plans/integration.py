"""Table integration jobs: loading, key checks, joins, cohorts, encoding and sinks.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the study
tables, and returns a DataFrame.  The ``*_SQL`` constants state what a job returns
as plain SQL over the same tables (views named ``demo``, ``outcome``, ``pred``,
``pred2`` and ``pred3``); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.encoding import dummy_encode_long, pack
from ..functions.stats import column_summary, outcome_summary, term_values
from ..operators import cohorts as C
from ..operators import joins as J
from ..operators import quality as Q
from ..sources import labfiles as LF
from ..sources import sinks
from ..sources.tables import (
    ASSAY_FIRST,
    ASSAYS,
    CATEGORICAL,
    DATABASE_TABLES,
    MEASURES,
    N_MARKERS,
    OUTCOMES,
    SCHEMAS,
    database_tables,
    read_table,
    table_path,
)
from .design import Study

# --- shared SQL fragments --------------------------------------------------------------

_LEVELS_CTE = """levels AS (
  SELECT 'gender' AS "column", gender AS level, CAST(row_number() OVER (ORDER BY gender) AS INTEGER) AS position
  FROM (SELECT DISTINCT gender FROM demo WHERE gender IS NOT NULL)
  UNION ALL
  SELECT 'age', age, CAST(row_number() OVER (ORDER BY age) AS INTEGER)
  FROM (SELECT DISTINCT age FROM demo WHERE age IS NOT NULL)
)"""

_COHORT_CTE = """cohorts AS (
  SELECT d.id, CASE WHEN EXISTS (SELECT 1 FROM outcome o WHERE o.id = d.id) THEN 'training' ELSE 'scoring' END AS cohort
  FROM demo d JOIN pred p ON p.id = d.id
)"""


def _dummy_list(col: str) -> str:
    return (
        f"(SELECT list(CASE WHEN d.{col} IS NULL THEN NULL WHEN d.{col} = l.level THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END "
        f"ORDER BY l.position) FROM levels l WHERE l.\"column\" = '{col}' AND l.position > 1)"
    )


_MEASURE_LIST = "[" + ", ".join(f"p.{m}" for m in MEASURES) + "]"
_BASE_FEATURES = f"list_concat(coalesce({_dummy_list('gender')}, []), coalesce({_dummy_list('age')}, []), {_MEASURE_LIST})"

_BASE_CTE = f"""{_LEVELS_CTE},
{_COHORT_CTE},
base AS (
  SELECT c.id, c.cohort, {_BASE_FEATURES} AS features
  FROM cohorts c JOIN demo d ON d.id = c.id JOIN pred p ON p.id = c.id
)"""

_NORM2 = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ASSAYS)
_CLEAN2_CTE = f"""norm2 AS (SELECT id, {_NORM2} FROM pred2),
per2 AS (
  SELECT id, count(*) AS n_rows, count(DISTINCT struct_pack({", ".join(ASSAYS)})) AS n_distinct,
         {", ".join(f"max({c}) AS {c}" for c in ASSAYS)}
  FROM norm2 GROUP BY id
),
clean2 AS (SELECT * FROM per2 WHERE n_distinct = 1 AND id IS NOT NULL)"""

_CLEAN3_CTE = f"""sized3 AS (SELECT id, features, len(features) AS n FROM pred3),
good3 AS (SELECT id, list_transform(features, lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS f FROM sized3 WHERE n = {N_MARKERS}),
per3 AS (SELECT id, count(*) AS n_rows, count(DISTINCT f) AS n_distinct, any_value(f) AS features FROM good3 GROUP BY id),
clean3 AS (SELECT id, features FROM per3 WHERE n_distinct = 1 AND id IS NOT NULL)"""

_ASSAY_LIST = "[" + ", ".join(f"c2.{c}" for c in ASSAYS) + "]"


# --- sources -------------------------------------------------------------------------


def load_database(spark: SparkSession, root: str) -> DataFrame:
    """Load the database tables with declared schemas, skipping system tables; check keys.

    One row per loaded table: its row count and column count (key included).  A null
    or repeated key in any of the tables fails the job.
    """
    names = database_tables(spark, root)
    tables = {n: read_table(spark, root, n) for n in names}
    Q.require_valid_keys(tables)
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns")) for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


LOAD_DATABASE_SQL = """
SELECT 'demo' AS "table", count(*) AS n_rows, CAST(3 AS INTEGER) AS n_columns FROM demo
UNION ALL SELECT 'outcome', count(*), CAST(19 AS INTEGER) FROM outcome
UNION ALL SELECT 'pred', count(*), CAST(106 AS INTEGER) FROM pred
"""


def scan_table(spark: SparkSession, root: str, name: str = "outcome") -> DataFrame:
    """Scan one stored table by name, unchanged, through the session catalog."""
    view = f"study_{name}"
    read_table(spark, root, name).createOrReplaceTempView(view)
    return spark.table(view)


SCAN_TABLE_SQL = "SELECT * FROM outcome"


def validate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key quality of all five tables; fails when demo, outcome or pred has a bad key.

    The report is written as ``key_report.csv`` before any failure.
    """
    tables = {n: read_table(spark, root, n) for n in ("demo", "outcome", "pred", "pred2", "pred3")}
    return Q.validate_keys(spark, tables, required=DATABASE_TABLES, path=sinks.output_path(spark, "key_report.csv"))


def _key_sql(t: str) -> str:
    return f"""SELECT '{t}' AS "table",
  (SELECT count(*) FROM {t}) AS n_rows,
  (SELECT count(*) FROM {t} WHERE id IS NULL) AS n_null_ids,
  (SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS n_repeated_ids,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_exact_repeats"""


VALIDATE_KEYS_SQL = (
    "SELECT *, n_null_ids = 0 AND n_repeated_ids = 0 AS valid FROM (\n"
    + "\nUNION ALL\n".join(_key_sql(t) for t in ("demo", "outcome", "pred", "pred2", "pred3"))
    + "\n)"
)


def missing_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and nulls (NaN counted as null) per table and non-key column, as stored."""
    tables = {n: read_table(spark, root, n) for n in ("demo", "outcome", "pred", "pred2", "pred3")}
    return Q.missing_value_counts(tables)


def _missing_sql() -> str:
    parts = []
    for t in ("demo", "outcome", "pred", "pred2", "pred3"):
        for f in SCHEMAS[t].fields:
            if f.name == "id":
                continue
            if isinstance(f.dataType, T.ArrayType):
                cnt = f"coalesce(sum(len(list_filter({f.name}, lambda x: x IS NULL OR isnan(x)))), 0)"
            elif isinstance(f.dataType, T.DoubleType):
                cnt = f"count(*) FILTER (WHERE {f.name} IS NULL OR isnan({f.name}))"
            else:
                cnt = f"count(*) FILTER (WHERE {f.name} IS NULL)"
            parts.append(f"SELECT '{t}' AS \"table\", '{f.name}' AS \"column\", count(*) AS n_rows, CAST({cnt} AS BIGINT) AS n_null FROM {t}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_COUNTS_SQL = _missing_sql()


def id_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids per combination of the tables that hold them."""
    tables = {n: read_table(spark, root, n).select("id") for n in ("demo", "outcome", "pred", "pred2", "pred3")}
    return Q.id_coverage(tables)


ID_COVERAGE_SQL = """
WITH ids AS (SELECT id FROM demo UNION SELECT id FROM outcome UNION SELECT id FROM pred UNION SELECT id FROM pred2 UNION SELECT id FROM pred3)
SELECT EXISTS (SELECT 1 FROM demo t WHERE t.id = i.id) AS in_demo,
       EXISTS (SELECT 1 FROM outcome t WHERE t.id = i.id) AS in_outcome,
       EXISTS (SELECT 1 FROM pred t WHERE t.id = i.id) AS in_pred,
       EXISTS (SELECT 1 FROM pred2 t WHERE t.id = i.id) AS in_pred2,
       EXISTS (SELECT 1 FROM pred3 t WHERE t.id = i.id) AS in_pred3,
       count(*) AS n_ids
FROM ids i WHERE i.id IS NOT NULL GROUP BY ALL
"""


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Lab-file lines set aside while reading, per table and reason."""
    st = Study(spark, root)
    return LF.quarantine_report(st.assays, st.markers).select("table", "reason", "n_rows", "n_ids")


QUARANTINE_REPORT_SQL = f"""
WITH {_CLEAN2_CTE},
{_CLEAN3_CTE},
wrong3 AS (SELECT id, count(*) AS n_rows FROM sized3 WHERE features IS NULL OR n <> {N_MARKERS} GROUP BY id)
SELECT 'pred2' AS "table", 'conflicting_id' AS reason, CAST(sum(n_rows) AS BIGINT) AS n_rows, count(*) AS n_ids FROM per2 WHERE n_distinct > 1 HAVING count(*) > 0
UNION ALL
SELECT 'pred3', 'wrong_length', CAST(sum(n_rows) AS BIGINT), count(*) FROM wrong3 HAVING count(*) > 0
UNION ALL
SELECT 'pred3', 'conflicting_id', CAST(sum(n_rows) AS BIGINT), count(*) FROM per3 WHERE n_distinct > 1 HAVING count(*) > 0
"""


def read_feature_csv(spark: SparkSession, root: str) -> DataFrame:
    """The assay file after quarantine: one row per clean id with v106 .. v304."""
    return Study(spark, root).assays.clean


READ_FEATURE_CSV_SQL = f"WITH {_CLEAN2_CTE} SELECT id, {', '.join(ASSAYS)} FROM clean2"


def read_wide_csv(spark: SparkSession, root: str) -> DataFrame:
    """The genotype file after quarantine: one row per clean id with its 44,850 markers."""
    return Study(spark, root).markers.clean


READ_WIDE_CSV_SQL = f"WITH {_CLEAN3_CTE} SELECT id, features FROM clean3"


def stage_wide_features(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned genotype rows once as a columnar table and read it back."""
    clean = Study(spark, root).markers.clean
    return sinks.stage_table(clean, "wide_features")


STAGE_WIDE_FEATURES_SQL = READ_WIDE_CSV_SQL


def import_lab_files(assay_lines: DataFrame, marker_lines: DataFrame) -> DataFrame:
    """Both lab files, given as lines of text in ``value``, as clean stored tables: (file, id, features).

    Lines that aren't an integer id and the right number of values, and lines of ids with
    conflicting values, are set aside and counted in the table ``lab_quarantine``.
    """
    reads = {"pred2": LF.read_lines(assay_lines, "pred2", len(ASSAYS)), "pred3": LF.read_lines(marker_lines, "pred3", N_MARKERS)}
    sinks.stage_table(LF.quarantine_report(*reads.values()), "lab_quarantine")
    return reduce(DataFrame.unionByName, [sinks.stage_table(r.clean, f"lab_{t}").select(F.lit(t).alias("file"), "id", "features") for t, r in reads.items()])


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Positional names of the headerless assay file: id, then V106 .. V304."""
    n_cols = len(spark.read.parquet(table_path(root, "pred2")).columns)  # as stored, not as declared
    names = ["id"] + LF.feature_names(ASSAY_FIRST, n_cols - 1)
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


RENAME_COLUMNS_SQL = """
SELECT CAST(0 AS INTEGER) AS position, 'id' AS name
UNION ALL SELECT CAST(k AS INTEGER), 'V' || CAST(105 + k AS VARCHAR) FROM range(1, 200) t(k)
"""


# --- joins ---------------------------------------------------------------------------


def inner_join(spark: SparkSession, root: str) -> DataFrame:
    """Subjects in both the demographics and the clinical measures."""
    st = Study(spark, root)
    return J.inner_join(st.demo, st.pred.select("id", "v1"), "id").select("id", "gender", "age", "v1")


INNER_JOIN_SQL = "SELECT d.id, d.gender, d.age, p.v1 FROM demo d JOIN pred p ON p.id = d.id"


def join_all(spark: SparkSession, root: str) -> DataFrame:
    """All three database tables inner-joined on the subject id."""
    st = Study(spark, root)
    return J.join_all([st.demo.select("id", "gender"), st.pred.select("id", "v1"), st.outcome.select("id", "o1")]).select("id", "gender", "v1", "o1")


JOIN_ALL_SQL = "SELECT d.id, d.gender, p.v1, o.o1 FROM demo d JOIN pred p ON p.id = d.id JOIN outcome o ON o.id = d.id"


def natural_join(spark: SparkSession, root: str) -> DataFrame:
    """demo joined to pred, then to outcome on every shared column name (here: id)."""
    st = Study(spark, root)
    left = J.inner_join(st.demo.select("id", "age"), st.pred.select("id", "v105"), "id")
    return J.natural_join(left, st.outcome.select("id", "o18")).select("id", "age", "v105", "o18")


NATURAL_JOIN_SQL = "SELECT id, age, v105, o18 FROM demo JOIN pred USING (id) JOIN outcome USING (id)"


def anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with demographics and measures but no outcome record."""
    st = Study(spark, root)
    with_pred = J.inner_join(st.demo, st.pred.select("id"), "id")
    return J.anti_join(with_pred, st.outcome, "id").select("id", "gender", "age")


ANTI_JOIN_SQL = """
SELECT d.id, d.gender, d.age FROM demo d JOIN pred p ON p.id = d.id
WHERE NOT EXISTS (SELECT 1 FROM outcome o WHERE o.id = d.id)
"""


def left_join(spark: SparkSession, root: str) -> DataFrame:
    """Scoring subjects with their first assay, kept when they have no clean assay row."""
    st = Study(spark, root)
    scoring = C.scoring_subjects(st.demo, st.pred, st.outcome)
    assays = st.assays.clean.select("id", "v106", F.lit(True).alias("_m"))
    return J.left_join(scoring, assays, "id").select("id", F.coalesce("_m", F.lit(False)).alias("matched"), "v106")


LEFT_JOIN_SQL = f"""
WITH {_COHORT_CTE}, {_CLEAN2_CTE}
SELECT c.id, c2.id IS NOT NULL AS matched, c2.v106 FROM cohorts c LEFT JOIN clean2 c2 ON c2.id = c.id
WHERE c.cohort = 'scoring'
"""


def attach_features(spark: SparkSession, root: str) -> DataFrame:
    """Base design followed by the 199 assays, for training and scoring subjects with assays."""
    d = Study(spark, root).design("extended")
    return d.frame.select("id", "cohort", "features")


ATTACH_FEATURES_SQL = f"""
WITH {_BASE_CTE}, {_CLEAN2_CTE}
SELECT b.id, b.cohort, list_concat(b.features, {_ASSAY_LIST}) AS features
FROM base b JOIN clean2 c2 ON c2.id = b.id
"""


def bind_columns(spark: SparkSession, root: str) -> DataFrame:
    """Scores beside each training subject's base design, paired one to one by id."""
    st = Study(spark, root)
    base = st.design("base").training().select("id", "features")
    scores = st.outcome.select("id", pack([F.col(o) for o in OUTCOMES]).alias("scores"))
    return J.bind_columns(scores, base, "id").select("id", "scores", "features")


BIND_COLUMNS_SQL = f"""
WITH {_BASE_CTE}
SELECT b.id, [{", ".join(f"o.{o}" for o in OUTCOMES)}] AS scores, b.features
FROM base b JOIN outcome o ON o.id = b.id
"""


# --- cohorts and folds ---------------------------------------------------------------


def split_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """(id, cohort): training when the subject has an outcome row, scoring otherwise."""
    st = Study(spark, root)
    return C.split_cohorts(st.demo, st.pred, st.outcome)


SPLIT_COHORTS_SQL = f"WITH {_COHORT_CTE} SELECT id, cohort FROM cohorts"


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """Key and categorical columns of the training join, as stored."""
    st = Study(spark, root)
    joined = J.join_all([st.demo, st.pred, st.outcome])
    return joined.select("id", "gender", "age")


SELECT_COLUMNS_SQL = "SELECT d.id, d.gender, d.age FROM demo d JOIN pred p ON p.id = d.id JOIN outcome o ON o.id = d.id"


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Training subjects with no null demographic, measure or score."""
    st = Study(spark, root)
    joined = J.join_all([st.demo, st.pred, st.outcome])
    cols = CATEGORICAL + MEASURES + OUTCOMES
    keep = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return joined.filter(keep).select("id")


COMPLETE_CASES_SQL = (
    "SELECT d.id FROM demo d JOIN pred p ON p.id = d.id JOIN outcome o ON o.id = d.id WHERE "
    + " AND ".join([f"d.{c} IS NOT NULL" for c in CATEGORICAL] + [f"p.{c} IS NOT NULL" for c in MEASURES] + [f"o.{c} IS NOT NULL" for c in OUTCOMES])
)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Training subjects split about 80/20 by id alone."""
    st = Study(spark, root)
    return C.train_test_split(C.training_subjects(st.demo, st.pred, st.outcome))


TRAIN_TEST_SPLIT_SQL = f"""
WITH {_COHORT_CTE}
SELECT id, CASE WHEN CAST(floor(id / 10) AS BIGINT) % 5 = 0 THEN 'testing' ELSE 'training' END AS split
FROM cohorts WHERE cohort = 'training'
"""


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Ten cross-validation folds for the training subjects: id mod 10."""
    st = Study(spark, root)
    return C.assign_folds(C.training_subjects(st.demo, st.pred, st.outcome))


ASSIGN_FOLDS_SQL = f"WITH {_COHORT_CTE} SELECT id, CAST(id % 10 AS INTEGER) AS fold FROM cohorts WHERE cohort = 'training'"


def level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Subjects per categorical level in each cohort."""
    st = Study(spark, root)
    cohorts = C.split_cohorts(st.demo, st.pred, st.outcome)
    return Q.level_counts(cohorts, st.demo, st.levels_frame, CATEGORICAL)


LEVEL_COUNTS_SQL = f"""
WITH {_LEVELS_CTE}, {_COHORT_CTE},
vals AS (
  SELECT 'gender' AS "column", d.gender AS level, c.cohort FROM cohorts c JOIN demo d ON d.id = c.id
  UNION ALL SELECT 'age', d.age, c.cohort FROM cohorts c JOIN demo d ON d.id = c.id
)
SELECT l."column", l.level,
       count(v.cohort) FILTER (WHERE v.cohort = 'training') AS n_training,
       count(v.cohort) FILTER (WHERE v.cohort = 'scoring') AS n_scoring
FROM levels l LEFT JOIN vals v ON v."column" = l."column" AND v.level = l.level
GROUP BY l."column", l.level
"""


# --- encoding ------------------------------------------------------------------------


def factor_levels(spark: SparkSession, root: str) -> DataFrame:
    """Levels of gender and age over all of demo, in code-point order."""
    return Study(spark, root).levels_frame


FACTOR_LEVELS_SQL = f"WITH {_LEVELS_CTE} SELECT * FROM levels"


def dummy_encode(spark: SparkSession, root: str) -> DataFrame:
    """(id, term, value) of every non-baseline level term, for subjects in demo and pred."""
    st = Study(spark, root)
    subjects = J.inner_join(st.demo, st.pred.select("id"), "id")
    return dummy_encode_long(subjects, st.terms)


DUMMY_ENCODE_SQL = f"""
WITH {_LEVELS_CTE}
SELECT d.id, l."column" || l.level AS term,
       CASE WHEN (CASE l."column" WHEN 'gender' THEN d.gender ELSE d.age END) IS NULL THEN NULL
            WHEN (CASE l."column" WHEN 'gender' THEN d.gender ELSE d.age END) = l.level THEN 1.0::DOUBLE
            ELSE 0.0::DOUBLE END AS value
FROM demo d JOIN pred p ON p.id = d.id JOIN levels l ON l.position > 1
"""


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The base design vector of each subject in demo and pred, with its null count."""
    d = Study(spark, root).design("base")
    return d.frame.select("id", "features", F.col("n_null").cast("int").alias("n_null"))


ASSEMBLE_FEATURES_SQL = f"""
WITH {_BASE_CTE}
SELECT id, features, CAST(len(list_filter(features, lambda x: x IS NULL)) AS INTEGER) AS n_null FROM base
"""


def _long_base_sql(where: str) -> str:
    """(id, term, value) of the base design, restricted by a cohort condition."""
    measures = " UNION ALL ".join(f"SELECT c.id, '{m}' AS term, p.{m} AS value FROM cohorts c JOIN pred p ON p.id = c.id WHERE {where}" for m in MEASURES)
    return f"""{_LEVELS_CTE}, {_COHORT_CTE},
long AS (
  SELECT c.id, l."column" || l.level AS term,
         CASE WHEN (CASE l."column" WHEN 'gender' THEN d.gender ELSE d.age END) IS NULL THEN NULL
              WHEN (CASE l."column" WHEN 'gender' THEN d.gender ELSE d.age END) = l.level THEN 1.0::DOUBLE
              ELSE 0.0::DOUBLE END AS value
  FROM cohorts c JOIN demo d ON d.id = c.id JOIN levels l ON l.position > 1 WHERE {where}
  UNION ALL {measures}
)"""


def mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """(id, term, value) for every null cell of the training subjects' base design."""
    d = Study(spark, root).design("base")
    long = term_values(d.training(), d.terms)
    means = long.groupBy("term").agg(F.avg("value").alias("mean"))
    return (
        long.filter(F.col("value").isNull())
        .join(F.broadcast(means), "term")
        .filter(F.col("mean").isNotNull())
        .select("id", "term", F.col("mean").alias("value"))
    )


MEAN_IMPUTE_SQL = f"""
WITH {_long_base_sql("c.cohort = 'training'")},
means AS (SELECT term, avg(value) AS mean FROM long GROUP BY term)
SELECT l.id, l.term, m.mean AS value FROM long l JOIN means m ON m.term = l.term
WHERE l.value IS NULL AND m.mean IS NOT NULL
"""


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per base predictor: count, nulls, mean, population sd and whether it is constant."""
    d = Study(spark, root).design("base")
    return column_summary(d.frame, d.terms)


FEATURE_SUMMARY_SQL = f"""
WITH {_long_base_sql("TRUE")}
SELECT term, count(value) AS n, count(*) - count(value) AS n_null, avg(value) AS mean,
       stddev_pop(value) AS sd_pop, (count(value) = 0 OR min(value) = max(value)) AS is_constant
FROM long GROUP BY term
"""


def outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per score over training subjects that have it: n, mean, population variance, range."""
    st = Study(spark, root)
    training = J.inner_join(C.training_subjects(st.demo, st.pred, st.outcome), st.outcome, "id")
    return outcome_summary(training, OUTCOMES)


OUTCOME_SUMMARY_SQL = f"WITH {_COHORT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{o}' AS outcome, count(o.{o}) AS n, avg(o.{o}) AS mean, var_pop(o.{o}) AS var_pop, min(o.{o}) AS min, max(o.{o}) AS max "
    f"FROM cohorts c JOIN outcome o ON o.id = c.id WHERE c.cohort = 'training'"
    for o in OUTCOMES
)


# --- sinks ---------------------------------------------------------------------------


def write_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the scoring subjects' ids as a headed CSV (replacing it) and read it back."""
    st = Study(spark, root)
    ids = C.scoring_subjects(st.demo, st.pred, st.outcome)
    path = sinks.output_path(spark, "idmissing.csv")
    sinks.write_csv(ids, path)
    return sinks.read_csv(spark, path, "id bigint")


WRITE_CSV_SQL = f"WITH {_COHORT_CTE} SELECT id FROM cohorts WHERE cohort = 'scoring'"


def write_numbered_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write training ids with a leading 1-based row number in id order; read it back."""
    st = Study(spark, root)
    ids = C.training_subjects(st.demo, st.pred, st.outcome)
    path = sinks.output_path(spark, "idall_numbered.csv")
    sinks.write_numbered_csv(ids, path, order_by="id")
    back = sinks.read_csv(spark, path, "row_number bigint, id bigint")
    return back


WRITE_NUMBERED_CSV_SQL = f"""
WITH {_COHORT_CTE}
SELECT row_number() OVER (ORDER BY id) AS row_number, id FROM cohorts WHERE cohort = 'training'
"""


def write_cohort_ids(spark: SparkSession, root: str) -> DataFrame:
    """Validate keys, then write idall.csv (training ids) and idmissing.csv (scoring ids)."""
    st = Study(spark, root)
    Q.require_valid_keys({"demo": st.demo, "outcome": st.outcome, "pred": st.pred})
    cohorts = C.split_cohorts(st.demo, st.pred, st.outcome)
    out = {}
    for cohort, fname, label in ((C.TRAINING, "idall.csv", "idall"), (C.SCORING, "idmissing.csv", "idmissing")):
        path = sinks.output_path(spark, fname)
        sinks.write_csv(cohorts.filter(F.col("cohort") == cohort).select("id"), path)
        out[label] = sinks.read_csv(spark, path, "id bigint").withColumn("cohort", F.lit(label))
    return out["idall"].unionByName(out["idmissing"])


WRITE_COHORT_IDS_SQL = f"""
WITH {_COHORT_CTE}
SELECT id, CASE cohort WHEN 'training' THEN 'idall' ELSE 'idmissing' END AS cohort FROM cohorts
"""


def stage_training_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the training table (scores + extended design) and the scoring table; read back both."""
    d = Study(spark, root).design("extended")
    training = d.training().select("id", "cohort", "scores", "features")
    scoring = d.scoring().select("id", "cohort", F.lit(None).cast("array<double>").alias("scores"), "features")
    t = sinks.stage_table(training, "training_table")
    s = sinks.stage_table(scoring, "scoring_table")
    return t.unionByName(s)


STAGE_TRAINING_TABLES_SQL = f"""
WITH {_BASE_CTE}, {_CLEAN2_CTE}
SELECT b.id, b.cohort,
       CASE WHEN b.cohort = 'training' THEN [{", ".join(f"o.{o}" for o in OUTCOMES)}] END AS scores,
       list_concat(b.features, {_ASSAY_LIST}) AS features
FROM base b JOIN clean2 c2 ON c2.id = b.id LEFT JOIN outcome o ON o.id = b.id
"""
