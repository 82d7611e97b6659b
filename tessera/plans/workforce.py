"""Workforce: effective-dated salary, title, department and manager histories.

A period is ``[from_date, to_date)``; the next period starts on the day the previous
ends and ``to_date = 9999-01-01`` marks the open (current) row. Raw dates run 18 years
behind the calendar the reports use, so reports first move every date forward.

Scale notes: every window is per employee (a few dozen versions at most). Histories
are intersected one at a time on the employee key with an overlap condition, so the
work per employee is bounded by the product of its own (non-overlapping) versions,
and manager periods join on the department through a side that holds only manager
rows. Peer benchmarks are one aggregation over rows exploded once per dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.functions.dates import OPEN_END, shift_years
from tessera.functions.numeric import pct_half_up, ratio_half_up
from tessera.operators import history as H
from tessera.operators.keys import unique_key_violations
from tessera.plans.sqlbits import ratio_half_up_sql
from tessera.session import Stages, materialize, spread
from tessera.sources import read_table

REPAIR_YEARS = 18
AS_OF = dt.date(2020, 8, 1)

# Keys that must be unique before the corrected tables are published.
TABLE_KEYS = {
    "employee": ["id"],
    "salary": ["employee_id", "from_date"],
    "job_history": ["employee_id", "kind", "value", "from_date"],
}
DATE_COLUMNS = {
    "employee": ["birth_date", "hire_date"],
    "salary": ["from_date", "to_date"],
    "job_history": ["from_date", "to_date"],
}

# ------------------------------------------------------------------ date repair


def shift_dates(df: DataFrame, cols: Sequence[str], years: int = REPAIR_YEARS,
                open_end: dt.date = OPEN_END) -> DataFrame:
    """Moves the given date columns by whole years, keeping the open-end marker (one
    projection, whatever the number of columns)."""
    return df.select(*[shift_years(c, years, open_end).alias(c) if c in cols else F.col(c) for c in df.columns])


def repaired(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A workforce table with its dates moved to the reporting calendar."""
    return shift_dates(read_table(spark, root, name), DATE_COLUMNS[name])


def by_employee(emp: DataFrame, sal: DataFrame, jh: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables dealt out by employee, to as many tasks as their rows need: joins and
    windows by employee then stay within these tasks."""
    rows = max(sal.count(), jh.count())
    return spread(emp, rows, "id"), spread(sal, rows, "employee_id"), spread(jh, rows, "employee_id")


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values that occur more than once, per table, as text for a report."""
    parts = []
    for name, keys in TABLE_KEYS.items():
        v = unique_key_violations(tables[name], keys)
        parts.append(v.select(F.lit(name).alias("table_name"),
                              F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                              "copies"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_workforce_tables(spark: SparkSession, root: str) -> DataFrame:
    """The corrected salary table (dates moved 18 years forward, open rows kept)."""
    return repaired(spark, root, "salary")


PUBLISH_WORKFORCE_TABLES_SQL = """
SELECT employee_id, amount,
       CASE WHEN from_date = DATE '9999-01-01' THEN from_date ELSE CAST(from_date + INTERVAL 18 YEAR AS DATE) END AS from_date,
       CASE WHEN to_date = DATE '9999-01-01' THEN to_date ELSE CAST(to_date + INTERVAL 18 YEAR AS DATE) END AS to_date
FROM salary
"""


class KeyViolationError(RuntimeError):
    """Raised when a table to be published breaks its key."""


def publish_workforce(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Repairs dates in employee, salary and job_history, validates their keys and writes
    three snapshot tables below ``out``, replacing the previous ones. Violations are
    written to ``<out>/key_violations`` and stop the publish. Snapshots stay as written
    until this job runs again."""
    tables = {name: repaired(spark, root, name) for name in TABLE_KEYS}
    violations = key_violations(tables)
    vpath = f"{out}/key_violations"
    violations.write.mode("overwrite").parquet(vpath)
    found = spark.read.parquet(vpath).limit(1).count()
    if found:
        raise KeyViolationError(f"key violations found; see {vpath}")
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{out}/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def refresh_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Stores ``df`` at ``path`` (replacing what was there) and returns the stored copy,
    which stays unchanged until the next refresh whatever happens to the sources.
    ``df`` must not read from ``path`` itself."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

# ------------------------------------------------------------- history reports


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Open rows per history and kind, with their employees and all rows."""
    sal = read_table(spark, root, "salary").select("employee_id", "to_date", F.lit("salary").alias("history"),
                                                   F.lit("salary").alias("kind"))
    jh = read_table(spark, root, "job_history").select("employee_id", "to_date", F.lit("job_history").alias("history"),
                                                       "kind")
    u = sal.unionByName(jh)
    is_open = F.col("to_date") == F.lit(OPEN_END)
    return u.groupBy("history", "kind").agg(
        F.count_if(is_open).alias("open_rows"),
        F.count_distinct(F.when(is_open, F.col("employee_id"))).alias("employees"),
        F.count(F.lit(1)).alias("all_rows"))


CURRENT_ROWS_SQL = """
WITH u AS (SELECT employee_id, to_date, 'salary' AS history, 'salary' AS kind FROM salary
           UNION ALL SELECT employee_id, to_date, 'job_history', kind FROM job_history)
SELECT history, kind, count(*) FILTER (WHERE to_date = DATE '9999-01-01') AS open_rows,
       count(DISTINCT CASE WHEN to_date = DATE '9999-01-01' THEN employee_id END) AS employees, count(*) AS all_rows
FROM u GROUP BY 1, 2
"""

def _by_emp():
    return Window.partitionBy("employee_id").orderBy("from_date")


def salary_changes_of(sal: DataFrame) -> DataFrame:
    """Every version with the previous amount and the percentage change from it (the old
    amount is the divisor)."""
    return H.period_changes(sal, "employee_id", "amount").select(
        "employee_id", "from_date", "to_date", "amount", "previous_amount", "pct_change")


def salary_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every salary version with the previous amount and the percentage change from it."""
    return salary_changes_of(read_table(spark, root, "salary"))


SALARY_CHANGES_SQL = f"""
WITH l AS (SELECT *, lag(amount) OVER (PARTITION BY employee_id ORDER BY from_date) AS previous_amount FROM salary)
SELECT employee_id, from_date, to_date, amount, previous_amount,
       {ratio_half_up_sql('amount - previous_amount', 'previous_amount', 2, 100, 'DECIMAL(12,2)')} AS pct_change FROM l
"""


def previous_salary_of(sal: DataFrame) -> DataFrame:
    """Per employee: the anchor version (the open one, else the latest), the version
    before it, and whether the employee has left."""
    return H.previous_value(sal, "employee_id", "amount")


def previous_salary(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: the current (or last) salary, the one before it, and whether they have
    left."""
    return previous_salary_of(read_table(spark, root, "salary"))


PREVIOUS_SALARY_SQL = """
WITH l AS (SELECT *, lag(amount) OVER (PARTITION BY employee_id ORDER BY from_date) AS previous_amount,
                  bool_or(to_date = DATE '9999-01-01') OVER (PARTITION BY employee_id) AS any_open,
                  row_number() OVER (PARTITION BY employee_id ORDER BY from_date DESC) AS rn FROM salary)
SELECT employee_id, amount AS last_amount, previous_amount, NOT any_open AS has_left FROM l
WHERE (any_open AND to_date = DATE '9999-01-01') OR (NOT any_open AND rn = 1)
"""


def latest_salaries(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The latest ``n`` salary versions of every employee, newest first."""
    return H.entity_versions(read_table(spark, root, "salary"), "employee_id", n=n).select(
        "employee_id", "version_rank", "amount", "from_date", "to_date")


LATEST_SALARIES_SQL = """
SELECT * FROM (SELECT employee_id, CAST(row_number() OVER (PARTITION BY employee_id ORDER BY from_date DESC) AS INTEGER) AS version_rank,
                      amount, from_date, to_date FROM salary) WHERE version_rank <= 3
"""


def _shift_sql(c: str) -> str:
    return f"(CASE WHEN {c} = DATE '9999-01-01' THEN {c} ELSE CAST({c} + INTERVAL 18 YEAR AS DATE) END)"


def positions(raw: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Each title and department of each employee, numbered from the newest, with its length in
    whole months (up to ``as_of`` for an open one). ``raw`` is the job history before its dates
    are moved: two of its days can become one, so rows are numbered by the stored dates."""
    newest = Window.partitionBy("employee_id", "kind").orderBy(F.desc("from_date"), "value")
    held = (raw.filter(F.col("kind").isin("title", "department"))
            .withColumn("position_no", F.row_number().over(newest).cast("int")))
    held = shift_dates(held, DATE_COLUMNS["job_history"])
    end = F.when(F.col("to_date") == F.lit(OPEN_END), F.lit(as_of)).otherwise(F.col("to_date"))
    months = ((F.year(end) - F.year("from_date")) * 12 + F.month(end) - F.month("from_date")
              - (F.day(end) < F.day("from_date")).cast("int"))
    return held.select("employee_id", "kind", "position_no", "value", F.col("from_date").alias("start_date"),
                       F.col("to_date").alias("end_date"), F.greatest(months, F.lit(0)).cast("bigint").alias("months"))


def position_history(spark: SparkSession, root: str) -> DataFrame:
    """Every title and department that each employee has held, and for how long."""
    return positions(read_table(spark, root, "job_history"))


POSITION_HISTORY_SQL = f"""
WITH p AS (SELECT employee_id, kind, value, {_shift_sql('from_date')} AS start_date, {_shift_sql('to_date')} AS end_date,
                  CAST(row_number() OVER (PARTITION BY employee_id, kind ORDER BY from_date DESC, value) AS INTEGER) AS position_no
           FROM job_history WHERE kind IN ('title', 'department')),
e AS (SELECT *, CASE WHEN end_date = DATE '9999-01-01' THEN DATE '2020-08-01' ELSE end_date END AS until FROM p)
SELECT employee_id, kind, position_no, value, start_date, end_date,
       CAST(greatest((year(until) - year(start_date)) * 12 + month(until) - month(start_date)
                     - CASE WHEN day(until) < day(start_date) THEN 1 ELSE 0 END, 0) AS BIGINT) AS months FROM e
"""


def turnover(jh: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per department and year up to ``as_of``: who joined, moved in, moved out and left, between
    opening and closing headcount. Takes dates of the reporting calendar.

    Each stay is a start and an end. A start on the day another stay of the same employee ends is
    a move, and so is that end; running sums of both give the headcounts.
    """
    stays = jh.filter((F.col("kind") == "department") & (F.col("from_date") < F.col("to_date")))
    turns = stays.select("employee_id", F.col("value").alias("department_id"),
                         F.inline(F.array(F.struct(F.lit(1).alias("step"), F.col("from_date").alias("day")),
                                          F.struct(F.lit(-1).alias("step"), F.col("to_date").alias("day")))))
    same_day = Window.partitionBy("employee_id", "day")
    turns = (turns.filter(F.col("day") <= F.lit(as_of))
             .withColumn("moves", F.min("step").over(same_day) != F.max("step").over(same_day)))
    counted = lambda step, moves: F.count_if((F.col("step") == step) & (F.col("moves") == moves))
    changes = turns.groupBy("department_id", F.year("day").alias("year")).agg(
        counted(1, False).alias("joined"), counted(1, True).alias("moved_in"),
        counted(-1, True).alias("moved_out"), counted(-1, False).alias("departed"))
    # Quiet years have no changes but may have staff.
    years = changes.groupBy("department_id").agg(F.explode(F.sequence(F.min("year"), F.lit(as_of.year))).alias("year"))
    kinds = ["joined", "moved_in", "moved_out", "departed"]
    so_far = Window.partitionBy("department_id").orderBy("year")
    growth = F.col("joined") + F.col("moved_in") - F.col("moved_out") - F.col("departed")
    return (years.join(changes, ["department_id", "year"], "left").na.fill(0, kinds)
            .withColumn("closing", F.sum(growth).over(so_far)).withColumn("opening", F.col("closing") - growth)
            .filter(F.greatest("opening", "closing", *kinds) > 0)
            .select("department_id", "year", "opening", *kinds, "closing"))


def department_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Staff turnover per department and year, as of the reporting date."""
    return turnover(repaired(spark, root, "job_history"))


DEPARTMENT_TURNOVER_SQL = f"""
WITH s AS (SELECT employee_id, value AS department_id, {_shift_sql('from_date')} AS f, {_shift_sql('to_date')} AS t
           FROM job_history WHERE kind = 'department'),
stay AS (SELECT * FROM s WHERE f < t),
y AS (SELECT department_id, CAST(year AS INTEGER) AS year, make_date(year - 1, 12, 31) AS opened,
             CASE WHEN year = 2020 THEN DATE '2020-08-01' ELSE make_date(year, 12, 31) END AS closed
      FROM (SELECT DISTINCT department_id FROM stay) CROSS JOIN (SELECT unnest(range(1900, 2021)) AS year)),
c AS (SELECT y.department_id, y.year,
             count(*) FILTER (WHERE f <= opened AND opened < t) AS opening,
             count(*) FILTER (WHERE f > opened AND f <= closed AND NOT EXISTS (SELECT 1 FROM stay o WHERE o.employee_id = stay.employee_id AND o.t = stay.f)) AS joined,
             count(*) FILTER (WHERE f > opened AND f <= closed AND EXISTS (SELECT 1 FROM stay o WHERE o.employee_id = stay.employee_id AND o.t = stay.f)) AS moved_in,
             count(*) FILTER (WHERE t > opened AND t <= closed AND EXISTS (SELECT 1 FROM stay o WHERE o.employee_id = stay.employee_id AND o.f = stay.t)) AS moved_out,
             count(*) FILTER (WHERE t > opened AND t <= closed AND NOT EXISTS (SELECT 1 FROM stay o WHERE o.employee_id = stay.employee_id AND o.f = stay.t)) AS departed,
             count(*) FILTER (WHERE f <= closed AND closed < t) AS closing
      FROM y JOIN stay USING (department_id) GROUP BY 1, 2)
SELECT * FROM c WHERE greatest(opening, joined, moved_in, moved_out, departed, closing) > 0
"""


def _new_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes not applied yet, one for each employee and date (the highest amount), with
    ``open_from``, the start of the employee's open row."""
    known = history.select("employee_id", F.col("from_date").alias("effective_date"))
    opened = (history.filter(F.col("to_date") == F.lit(OPEN_END)).groupBy("employee_id").agg(F.max("from_date").alias("open_from")))
    return (changes.groupBy("employee_id", "effective_date").agg(F.max("amount").alias("amount"))
            .join(known, ["employee_id", "effective_date"], "left_anti").join(opened, "employee_id", "left"))


def back_dated_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that :func:`apply_changes` sets aside, with the reason."""
    return (_new_changes(history, changes).filter(F.col("effective_date") < F.col("open_from"))
            .select("employee_id", "amount", "effective_date", F.lit("takes effect before the open salary began").alias("reason")))


def apply_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Merges salary changes (``employee_id, amount, effective_date``) into a salary
    history: the open row is closed on the first effective date, and each change lasts until
    the employee's next one.

    A change whose employee already has a row starting on the effective date is already
    applied and is skipped, so applying a batch twice equals applying it once. Changes from
    before the open row are left out; see :func:`back_dated_changes`.
    """
    todo = _new_changes(history, changes).filter(F.col("open_from").isNull() | (F.col("effective_date") > F.col("open_from")))
    closing = todo.groupBy("employee_id").agg(F.min("effective_date").alias("closed"))
    merged = (history.join(closing, "employee_id", "left")
              .select("employee_id", "amount", "from_date",
                      F.when(F.col("to_date") == F.lit(OPEN_END), F.coalesce("closed", "to_date")).otherwise(F.col("to_date")).alias("to_date")))
    following = F.lead("effective_date").over(Window.partitionBy("employee_id").orderBy("effective_date"))
    added = todo.select("employee_id", "amount", F.col("effective_date").alias("from_date"), F.coalesce(following, F.lit(OPEN_END)).alias("to_date"))
    return merged.unionByName(added)


def write_applied_changes(history: DataFrame, changes: DataFrame, path: str) -> str:
    """Writes the merged history to ``path``, a new location that the history is not read
    from (a table is never overwritten while a plan still reads it)."""
    apply_changes(history, changes).write.mode("overwrite").parquet(path)
    return path

# ----------------------------------------------------------------- snapshot


def snapshot_from(emp: DataFrame, sal: DataFrame, jh: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per current employee: names, gender, title, salary, department, manager, latest
    rise and three tenures as of ``as_of``. Inputs carry reporting-calendar dates."""
    is_open = F.col("to_date") == F.lit(OPEN_END)
    rise = (salary_changes_of(sal).filter(is_open)
            .select("employee_id", F.col("amount").alias("salary"), F.col("pct_change").alias("rise_pct")))
    title = jh.filter((F.col("kind") == "title") & is_open).select(
        "employee_id", F.col("value").alias("title"), F.col("from_date").alias("title_from"))
    dept = jh.filter((F.col("kind") == "department") & is_open).select(
        "employee_id", F.col("value").alias("department_id"), F.col("from_date").alias("dept_from"))
    names = emp.select(F.col("id").alias("employee_id"), "gender", "hire_date",
                       F.concat_ws(" ", "first_name", "last_name").alias("employee_name"))
    managers = (jh.filter((F.col("kind") == "manager") & is_open)
                  .select(F.col("value").alias("department_id"), F.col("employee_id").alias("manager_emp"))
                  .join(emp.select(F.col("id").alias("manager_emp"),
                                   F.concat_ws(" ", "first_name", "last_name").alias("manager_name")), "manager_emp")
                  .groupBy("department_id").agg(F.min("manager_name").alias("manager_name")))
    y = F.lit(as_of.year)
    j = (names.join(rise, "employee_id").join(title, "employee_id").join(dept, "employee_id")
              .join(managers, "department_id", "left"))
    return j.select("employee_id", "employee_name", "gender", "title", "salary", "department_id", "manager_name",
                    "rise_pct",
                    (y - F.year("hire_date")).cast("int").alias("company_tenure"),
                    (y - F.year("title_from")).cast("int").alias("title_tenure"),
                    (y - F.year("dept_from")).cast("int").alias("department_tenure"))


def current_employee_snapshot(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per current employee as of ``as_of``: names, gender, title, salary, department,
    manager, latest rise and three tenures."""
    return snapshot_from(*by_employee(repaired(spark, root, "employee"), repaired(spark, root, "salary"),
                                      repaired(spark, root, "job_history")), as_of)


_SNAPSHOT_CTE = f"""
e AS (SELECT id, first_name, last_name, gender, {_shift_sql('hire_date')} AS hire_date FROM employee),
s AS (SELECT employee_id, amount, to_date,
             lag(amount) OVER (PARTITION BY employee_id ORDER BY from_date) AS prev FROM salary),
cs AS (SELECT employee_id, amount AS salary,
              {ratio_half_up_sql('amount - prev', 'prev', 2, 100, 'DECIMAL(12,2)')} AS rise_pct
       FROM s WHERE to_date = DATE '9999-01-01'),
t AS (SELECT employee_id, value AS title, {_shift_sql('from_date')} AS tf FROM job_history
      WHERE kind = 'title' AND to_date = DATE '9999-01-01'),
d AS (SELECT employee_id, value AS department_id, {_shift_sql('from_date')} AS df FROM job_history
      WHERE kind = 'department' AND to_date = DATE '9999-01-01'),
m AS (SELECT j.value AS department_id, min(me.first_name || ' ' || me.last_name) AS manager_name
      FROM job_history j JOIN employee me ON me.id = j.employee_id
      WHERE j.kind = 'manager' AND j.to_date = DATE '9999-01-01' GROUP BY 1),
snap AS (SELECT e.id AS employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.gender, t.title,
                cs.salary, d.department_id, m.manager_name, cs.rise_pct,
                CAST(2020 - year(e.hire_date) AS INTEGER) AS company_tenure,
                CAST(2020 - year(t.tf) AS INTEGER) AS title_tenure,
                CAST(2020 - year(d.df) AS INTEGER) AS department_tenure
         FROM e JOIN cs ON cs.employee_id = e.id JOIN t ON t.employee_id = e.id JOIN d ON d.employee_id = e.id
         LEFT JOIN m ON m.department_id = d.department_id)"""

CURRENT_EMPLOYEE_SNAPSHOT_SQL = f"WITH {_SNAPSHOT_CTE} SELECT * FROM snap"


def store_snapshot(spark: SparkSession, root: str, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stores the current-employee snapshot; it stays stale until stored again."""
    return refresh_snapshot(current_employee_snapshot(spark, root, as_of), path)

# ----------------------------------------------------------------- dashboards


def _round0(c: Column) -> Column:
    return F.round(c, 0).cast("bigint")


def dashboard(snap: DataFrame, by: Sequence[str], tenure: str, share_within: Sequence[str] = ()) -> DataFrame:
    """Headcount, share, mean tenure and rise, and salary statistics per group, all rounded
    half-up to whole numbers; percentiles interpolate linearly; sample deviation."""
    agg = snap.groupBy(*by).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.sum(tenure).alias("__ten"),
        F.sum((F.col("rise_pct") * 100).cast("bigint")).alias("__rise"), F.count("rise_pct").alias("__nrise"),
        F.sum("salary").alias("__sal"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
        F.percentile("salary", [0.25, 0.5, 0.75]).alias("__q"),
        F.stddev_samp("salary").alias("__sd"))
    total = F.sum("headcount").over(Window.partitionBy(*share_within) if share_within else Window.partitionBy(F.lit(0)))
    return agg.select(
        *by, "headcount",
        pct_half_up("headcount", total, 0, "bigint").alias("share_pct"),
        ratio_half_up("__ten", "headcount", 0, "bigint").alias("avg_tenure"),
        ratio_half_up("__rise", F.col("__nrise") * 100, 0, "bigint").alias("avg_rise_pct"),
        ratio_half_up("__sal", "headcount", 0, "bigint").alias("avg_salary"),
        F.col("min_salary").cast("bigint").alias("min_salary"), F.col("max_salary").cast("bigint").alias("max_salary"),
        _round0(F.col("__q")[1]).alias("median_salary"),
        _round0(F.col("__q")[2] - F.col("__q")[0]).alias("iqr_salary"),
        _round0(F.col("__sd")).alias("stddev_salary"))


def company_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per gender among current employees."""
    return dashboard(current_employee_snapshot(spark, root), ["gender"], "company_tenure")


def department_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per department and gender; shares within the department."""
    return dashboard(current_employee_snapshot(spark, root), ["department_id", "gender"], "department_tenure",
                     ["department_id"])


def title_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per title and gender; shares within the title."""
    return dashboard(current_employee_snapshot(spark, root), ["title", "gender"], "title_tenure", ["title"])


def _dashboard_sql(by: str, tenure: str, within: str | None) -> str:
    part = f"PARTITION BY {within}" if within else ""
    return f"""
WITH {_SNAPSHOT_CTE},
a AS (SELECT {by}, count(*) AS headcount, sum({tenure}) AS ten, sum(CAST(rise_pct * 100 AS BIGINT)) AS rise,
             count(rise_pct) AS nrise, sum(salary) AS sal, min(salary) AS min_salary, max(salary) AS max_salary,
             quantile_cont(salary, 0.25) AS q1, quantile_cont(salary, 0.5) AS q2, quantile_cont(salary, 0.75) AS q3,
             stddev_samp(salary) AS sd FROM snap GROUP BY {by}),
b AS (SELECT *, sum(headcount) OVER ({part}) AS total FROM a)
SELECT {by}, headcount, {ratio_half_up_sql('headcount', 'total', 0, 100)} AS share_pct,
       {ratio_half_up_sql('ten', 'headcount', 0)} AS avg_tenure,
       {ratio_half_up_sql('rise', 'nrise * 100', 0)} AS avg_rise_pct,
       {ratio_half_up_sql('sal', 'headcount', 0)} AS avg_salary,
       CAST(min_salary AS BIGINT) AS min_salary, CAST(max_salary AS BIGINT) AS max_salary,
       CAST(round(q2) AS BIGINT) AS median_salary, CAST(round(q3 - q1) AS BIGINT) AS iqr_salary,
       CAST(round(sd) AS BIGINT) AS stddev_salary FROM b
"""


COMPANY_DASHBOARD_SQL = _dashboard_sql("gender", "company_tenure", None)
DEPARTMENT_DASHBOARD_SQL = _dashboard_sql("department_id, gender", "department_tenure", "department_id")
TITLE_DASHBOARD_SQL = _dashboard_sql("title, gender", "title_tenure", "title")

# ----------------------------------------------------------------- benchmarks

PEER_DIMENSIONS = ("tenure", "gender", "department", "title")


def _peer_value(dim: str) -> Column:
    return {"tenure": F.col("company_tenure").cast("string"), "gender": F.col("gender"),
            "department": F.col("department_id"), "title": F.col("title")}[dim]


def peer_groups(snap: DataFrame, dims: Sequence[str] = PEER_DIMENSIONS) -> DataFrame:
    """Employees and salary sum per (dimension, value): each row is exploded once per
    dimension and one aggregation covers all of them (a grouping-sets pass)."""
    tagged = snap.select("salary", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), _peer_value(d).alias("value")) for d in dims])).alias("g"))
    return tagged.groupBy("g.dimension", "g.value").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("salary_sum"))


def peer_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Mean current salary by company tenure, gender, department and title separately."""
    g = peer_groups(current_employee_snapshot(spark, root))
    return g.select("dimension", "value", "employees", (F.col("salary_sum") / F.col("employees")).alias("avg_salary"))


PEER_BENCHMARKS_SQL = f"""
WITH {_SNAPSHOT_CTE}
SELECT 'tenure' AS dimension, CAST(company_tenure AS VARCHAR) AS value, count(*) AS employees, CAST(sum(salary) AS DOUBLE) / count(*) AS avg_salary FROM snap GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*), CAST(sum(salary) AS DOUBLE) / count(*) FROM snap GROUP BY 2
UNION ALL SELECT 'department', department_id, count(*), CAST(sum(salary) AS DOUBLE) / count(*) FROM snap GROUP BY 2
UNION ALL SELECT 'title', title, count(*), CAST(sum(salary) AS DOUBLE) / count(*) FROM snap GROUP BY 2
"""


def benchmark_comparison_from(snap: DataFrame, stages: Stages | None = None) -> DataFrame:
    """Each employee's salary against the rounded mean of each peer group and the whole
    percent gap to the unrounded mean, computed exactly from the group's salary sum.

    ``snap`` is read twice and should be stored. The groups are stored, so that Spark sees how
    few they are and sends them to the employees, not the employees to them."""
    groups = materialize(peer_groups(snap), stages)
    out = snap.select("employee_id", "salary", *[_peer_value(d).alias(f"__{d}") for d in PEER_DIMENSIONS])
    for d in PEER_DIMENSIONS:
        g = groups.filter(F.col("dimension") == d).select(
            F.col("value").alias(f"__{d}"), F.col("employees").alias(f"__n_{d}"), F.col("salary_sum").alias(f"__s_{d}"))
        out = out.join(g, f"__{d}")
    cols = ["employee_id", "salary"]
    for d in PEER_DIMENSIONS:
        n, s = F.col(f"__n_{d}"), F.col(f"__s_{d}")
        gap_num = (F.col("salary").cast("decimal(38,0)") * n - s)
        cols += [ratio_half_up(s, n, 0, "bigint").alias(f"{d}_benchmark"),
                 ratio_half_up(gap_num, s, 0, "bigint", factor=100).alias(f"{d}_gap_pct")]
    return out.select(*cols)


def benchmark_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each current employee's salary against the rounded mean of their tenure, gender,
    department and title peers, with whole-percent gaps."""
    return benchmark_comparison_from(materialize(current_employee_snapshot(spark, root)))


BENCHMARK_COMPARISON_SQL = f"""
WITH {_SNAPSHOT_CTE},
gt AS (SELECT company_tenure AS v, count(*) AS n, sum(salary) AS s FROM snap GROUP BY 1),
gg AS (SELECT gender AS v, count(*) AS n, sum(salary) AS s FROM snap GROUP BY 1),
gd AS (SELECT department_id AS v, count(*) AS n, sum(salary) AS s FROM snap GROUP BY 1),
gl AS (SELECT title AS v, count(*) AS n, sum(salary) AS s FROM snap GROUP BY 1)
SELECT snap.employee_id, snap.salary,
       {ratio_half_up_sql('gt.s', 'gt.n', 0)} AS tenure_benchmark,
       {ratio_half_up_sql('snap.salary * gt.n - gt.s', 'gt.s', 0, 100)} AS tenure_gap_pct,
       {ratio_half_up_sql('gg.s', 'gg.n', 0)} AS gender_benchmark,
       {ratio_half_up_sql('snap.salary * gg.n - gg.s', 'gg.s', 0, 100)} AS gender_gap_pct,
       {ratio_half_up_sql('gd.s', 'gd.n', 0)} AS department_benchmark,
       {ratio_half_up_sql('snap.salary * gd.n - gd.s', 'gd.s', 0, 100)} AS department_gap_pct,
       {ratio_half_up_sql('gl.s', 'gl.n', 0)} AS title_benchmark,
       {ratio_half_up_sql('snap.salary * gl.n - gl.s', 'gl.s', 0, 100)} AS title_gap_pct
FROM snap JOIN gt ON gt.v = snap.company_tenure JOIN gg ON gg.v = snap.gender
JOIN gd ON gd.v = snap.department_id JOIN gl ON gl.v = snap.title
"""

# ------------------------------------------------------------------ timeline


def intersect_from(sal: DataFrame, jh: DataFrame, stages: Stages | None = None) -> DataFrame:
    """Career slices where salary, title, department and that department's manager are all
    constant: every combination of overlapping versions, cut to ``[latest from, earliest
    to)``; times without a manager give no slice.

    The few manager periods are stored first: knowing their size, Spark sends them to the
    slices and does not shuffle all careers by department."""
    s = sal.select("employee_id", "amount", F.col("from_date").alias("lo"), F.col("to_date").alias("hi"))
    t = jh.filter(F.col("kind") == "title").select("employee_id", F.col("value").alias("title"),
                                                   F.col("from_date").alias("f"), F.col("to_date").alias("t"))
    d = jh.filter(F.col("kind") == "department").select("employee_id", F.col("value").alias("department_id"),
                                                        F.col("from_date").alias("f"), F.col("to_date").alias("t"))
    m = jh.filter(F.col("kind") == "manager").select(F.col("value").alias("department_id"),
                                                     F.col("employee_id").alias("manager_id"),
                                                     F.col("from_date").alias("f"), F.col("to_date").alias("t"))
    m = materialize(m, stages)
    x = H.intersect_periods(s, t, ["employee_id"], ["title"])
    x = H.intersect_periods(x, d, ["employee_id"], ["department_id"])
    x = H.intersect_periods(x, m, ["department_id"], ["manager_id"])
    return x.select("employee_id", F.col("lo").alias("from_date"), F.col("hi").alias("to_date"), "amount", "title",
                    "department_id", "manager_id")


def intersect_histories(spark: SparkSession, root: str) -> DataFrame:
    """Career slices on raw dates."""
    _, sal, jh = by_employee(*[read_table(spark, root, name) for name in ("employee", "salary", "job_history")])
    return intersect_from(sal, jh)


_SLICES_CTE = """
t AS (SELECT * FROM job_history WHERE kind = 'title'),
d AS (SELECT * FROM job_history WHERE kind = 'department'),
m AS (SELECT * FROM job_history WHERE kind = 'manager'),
sl AS (SELECT s.employee_id, greatest(s.from_date, t.from_date, d.from_date, m.from_date) AS from_date,
              least(s.to_date, t.to_date, d.to_date, m.to_date) AS to_date, s.amount, t.value AS title,
              d.value AS department_id, m.employee_id AS manager_id
       FROM salary s JOIN t ON t.employee_id = s.employee_id JOIN d ON d.employee_id = s.employee_id
       JOIN m ON m.value = d.value),
slices AS (SELECT * FROM sl WHERE from_date < to_date)"""

INTERSECT_HISTORIES_SQL = f"WITH {_SLICES_CTE} SELECT * FROM slices"


def change_events_of(slices: DataFrame) -> DataFrame:
    """Labels each slice by what changed from the previous one: salary up, salary down,
    department, manager, title, in that priority; NULL for the first slice or no change."""
    w = Window.partitionBy("employee_id").orderBy("from_date")
    p = (slices.withColumn("previous_amount", F.lag("amount").over(w))
               .withColumn("previous_title", F.lag("title").over(w))
               .withColumn("previous_department_id", F.lag("department_id").over(w))
               .withColumn("previous_manager_id", F.lag("manager_id").over(w)))
    first = F.col("previous_amount").isNull() & F.col("previous_title").isNull()
    event = (F.when(first, F.lit(None).cast("string"))
              .when(F.col("amount") > F.col("previous_amount"), "Salary Increase")
              .when(F.col("amount") < F.col("previous_amount"), "Salary Decrease")
              .when(F.col("department_id") != F.col("previous_department_id"), "Dept Transfer")
              .when(F.col("manager_id") != F.col("previous_manager_id"), "Reporting Line Change")
              .when(F.col("title") != F.col("previous_title"), "Title Change"))
    return p.select("employee_id", "from_date", "to_date", "amount", "previous_amount",
                    (F.col("amount") - F.col("previous_amount")).alias("amount_change"),
                    pct_half_up(F.col("amount") - F.col("previous_amount"), "previous_amount", 2,
                                "decimal(12,2)").alias("pct_change"),
                    "previous_title", "previous_department_id", "previous_manager_id", event.alias("event"),
                    "title", "department_id", "manager_id")


def change_events(spark: SparkSession, root: str) -> DataFrame:
    """Career slices (raw dates) labelled by what changed from the previous slice, with the
    salary change in amount and percent."""
    ev = change_events_of(intersect_histories(spark, root))
    return ev.drop("title", "department_id", "manager_id")


CHANGE_EVENTS_SQL = f"""
WITH {_SLICES_CTE},
p AS (SELECT *, lag(amount) OVER w AS previous_amount, lag(title) OVER w AS previous_title,
             lag(department_id) OVER w AS previous_department_id, lag(manager_id) OVER w AS previous_manager_id,
             row_number() OVER w AS rn
      FROM slices WINDOW w AS (PARTITION BY employee_id ORDER BY from_date))
SELECT employee_id, from_date, to_date, amount, previous_amount, amount - previous_amount AS amount_change,
       {ratio_half_up_sql('amount - previous_amount', 'previous_amount', 2, 100, 'DECIMAL(12,2)')} AS pct_change,
       previous_title, previous_department_id, previous_manager_id,
       CASE WHEN rn = 1 THEN NULL WHEN amount > previous_amount THEN 'Salary Increase'
            WHEN amount < previous_amount THEN 'Salary Decrease'
            WHEN department_id <> previous_department_id THEN 'Dept Transfer'
            WHEN manager_id <> previous_manager_id THEN 'Reporting Line Change'
            WHEN title <> previous_title THEN 'Title Change' END AS event
FROM p
"""


def history_report_from(emp: DataFrame, sal: DataFrame, jh: DataFrame, as_of: dt.date = AS_OF,
                        stages: Stages | None = None) -> DataFrame:
    """The employee deep-dive: every labelled career slice (reporting-calendar dates) with
    the employee's and manager's names, age and company tenure at ``as_of``, the current
    peer benchmarks, and the latest rise on the newest slice only; ``event_no`` numbers
    slices newest first.

    All tables are dealt out by employee once, so every join and window by employee stays within
    its task. The few managers' names are stored, so that Spark sends them to the slices. What is
    known of an employee is put together first, so that the slices, which a task already holds in
    several sorts, are joined with it once."""
    managers = jh.filter(F.col("kind") == "manager").select(F.col("employee_id").alias("manager_id"))
    mgr = materialize(emp.select(F.col("id").alias("manager_id"), F.concat_ws(" ", "first_name", "last_name").alias("manager_name"))
                      .join(managers, "manager_id", "left_semi"), stages)
    emp, sal, jh = by_employee(emp, sal, jh)
    ev = change_events_of(intersect_from(sal, jh, stages))
    people = emp.select(F.col("id").alias("employee_id"), F.concat_ws(" ", "first_name", "last_name").alias("employee_name"),
                        "gender", "birth_date", "hire_date")
    snap = materialize(snapshot_from(emp, sal, jh, as_of), stages)
    bench = benchmark_comparison_from(snap, stages).drop("salary")
    latest = snap.select("employee_id", F.col("rise_pct").alias("__latest_rise"))
    w = Window.partitionBy("employee_id").orderBy(F.col("from_date").desc())
    y = F.lit(as_of.year)
    known = materialize(people.join(bench, "employee_id", "left").join(latest, "employee_id", "left"), stages)
    j = (ev.join(known, "employee_id").join(mgr, "manager_id", "left")
           .withColumn("event_no", F.row_number().over(w).cast("int")))
    return j.select(
        "employee_id", "event_no", "employee_name", "gender",
        (y - F.year("birth_date")).cast("int").alias("age"),
        (y - F.year("hire_date")).cast("int").alias("company_tenure"),
        "from_date", "to_date", "title", "department_id", "manager_id", "manager_name",
        "amount", "previous_amount", "amount_change", "pct_change", "event",
        F.when(F.col("event_no") == 1, F.col("__latest_rise")).alias("latest_rise_pct"),
        *[c for c in bench.columns if c != "employee_id"])


def employee_history_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The per-employee deep-dive: every labelled career slice with names, age, tenure,
    benchmarks and the latest rise, numbered newest first."""
    return history_report_from(repaired(spark, root, "employee"), repaired(spark, root, "salary"),
                               repaired(spark, root, "job_history"), as_of)


def recent_employee_events(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest ``n`` labelled slices per employee from the deep-dive report."""
    return employee_history_report(spark, root).filter(F.col("event_no") <= n)


def department_headcount_by_year(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Employees in each department on 1 January of each year up to ``as_of`` (reporting
    calendar): a period ``[from, to)`` counts for year Y when it holds Y-01-01. Each
    period expands to the bounded list of years it covers, then one aggregation counts."""
    d = repaired(spark, root, "job_history").filter(F.col("kind") == "department")
    jan1 = lambda y: F.make_date(y, F.lit(1), F.lit(1))
    first = F.when(F.col("from_date") == jan1(F.year("from_date")), F.year("from_date")).otherwise(F.year("from_date") + 1)
    last_open = F.when(F.col("to_date") > jan1(F.year("to_date")), F.year("to_date")).otherwise(F.year("to_date") - 1)
    last = F.least(last_open, F.lit(as_of.year))
    years = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    per = d.select("employee_id", F.col("value").alias("department_id"), F.explode(years).alias("year"))
    return per.groupBy("department_id", "year").agg(F.count_distinct("employee_id").alias("employees"))


DEPARTMENT_HEADCOUNT_BY_YEAR_SQL = f"""
WITH d AS (SELECT employee_id, value AS department_id, {_shift_sql('from_date')} AS f, {_shift_sql('to_date')} AS t
           FROM job_history WHERE kind = 'department'),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(1900, 2021))
SELECT d.department_id, y.year, count(DISTINCT d.employee_id) AS employees
FROM d JOIN y ON d.f <= make_date(y.year, 1, 1) AND make_date(y.year, 1, 1) < d.t
GROUP BY 1, 2
"""
