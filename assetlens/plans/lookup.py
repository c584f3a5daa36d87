"""Contract-health lookup: resolve requested configuration items (CIs) to a status and score.

A lookup request is a table of (request_id, request_pos, ci_code) rows. Ids are validated
and de-duplicated per request, only the requested CIs' contract rows are read (a semi
join in place of chunked IN lists), each CI's rows are reduced to one outcome with a
single partial/final aggregation, and the outcome is joined back to every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators.neighbours import with_running_sums
from assetlens.sources.tables import read_table

SCORE_COLUMNS_IN = (
    "ContractCI_ConfigurationItemCode", "ContractStatusFlag", "Health_Score", "action_plan", "record_seq",
)

# Outcome texts: status, score_status and message per case.
NOT_FOUND = ("not_available", "not_available", "No contract records found for this configuration item")
INACTIVE = ("Inactive", "not_available", "No active contracts for this configuration item")
NO_SCORES = ("Active", "not_available_score", "Active contracts have no health scores")
SCORED = ("Active", "available", "Health score from active contracts")
INVALID = "INVALID_REQUEST"


def ci_request_dedup(requests: DataFrame) -> DataFrame:
    """Per request: non-null ids compared as exact text, each kept once at its first position."""
    return (
        requests.where(F.col("ci_code").isNotNull())
        .groupBy("request_id", F.col("ci_code").alias("ci_id"))
        .agg(F.min("request_pos").alias("request_pos"))
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests whose ids are all NULL: nothing to resolve."""
    return (
        requests.groupBy("request_id")
        .agg(F.count("ci_code").alias("ids"))
        .where(F.col("ids") == 0)
        .select("request_id")
    )


def _active() -> F.Column:
    return F.coalesce(F.upper("ContractStatusFlag") == "ACTIVE", F.lit(False))


def _scored() -> F.Column:
    return _active() & F.col("Health_Score").isNotNull() & ~F.isnan("Health_Score")


def ci_health_resolve(scores: DataFrame) -> DataFrame:
    """One outcome per distinct CI code over its contract rows."""
    active, scored, score = _active(), _scored(), F.col("Health_Score")
    plan = F.col("action_plan")
    agg = scores.groupBy(F.col("ContractCI_ConfigurationItemCode").alias("ci_id")).agg(
        F.count_if(active).alias("_active"),
        F.count_if(scored).alias("_scored"),
        F.avg(F.when(scored, score)).alias("_mean"),
        F.min(F.when(scored & plan.isNotNull(), F.struct(F.col("record_seq"), plan.alias("plan")))).alias("_first"),
    )

    def pick(i: int) -> F.Column:
        return (
            F.when(F.col("_active") == 0, F.lit(INACTIVE[i]))
            .when(F.col("_scored") == 0, F.lit(NO_SCORES[i]))
            .otherwise(F.lit(SCORED[i]))
        )

    has_score = F.col("_scored") > 0
    return agg.select(
        "ci_id",
        pick(0).alias("status"),
        F.when(has_score, F.col("_mean")).alias("health_score"),
        pick(1).alias("score_status"),
        F.when(has_score, F.col("_first.plan")).alias("action_plan"),
        F.when(F.col("_scored") > 1, F.col("_scored")).alias("total_active_records"),
        pick(2).alias("message"),
    )


def ci_health_lookup(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Every request and distinct id with its outcome; all-NULL requests appear once as invalid."""
    wanted = ci_request_dedup(requests)
    needed = scores.join(
        wanted.select(F.col("ci_id").alias("ContractCI_ConfigurationItemCode")).distinct(),
        on="ContractCI_ConfigurationItemCode",
        how="left_semi",
    )
    resolved = ci_health_resolve(needed)
    answered = wanted.join(resolved, on="ci_id", how="left").select(
        "request_id",
        "ci_id",
        "request_pos",
        F.coalesce(F.col("status"), F.lit(NOT_FOUND[0])).alias("status"),
        "health_score",
        F.coalesce(F.col("score_status"), F.lit(NOT_FOUND[1])).alias("score_status"),
        "action_plan",
        "total_active_records",
        F.coalesce(F.col("message"), F.lit(NOT_FOUND[2])).alias("message"),
    )
    invalid = rejected_requests(requests).select(
        "request_id",
        F.lit(None).cast("string").alias("ci_id"),
        F.lit(None).cast("int").alias("request_pos"),
        F.lit(INVALID).alias("status"),
        F.lit(None).cast("double").alias("health_score"),
        F.lit(None).cast("string").alias("score_status"),
        F.lit(None).cast("string").alias("action_plan"),
        F.lit(None).cast("long").alias("total_active_records"),
        F.lit(None).cast("string").alias("message"),
    )
    return answered.unionByName(invalid)


def store_scores(scores: DataFrame, table: str, path: str, buckets: int) -> DataFrame:
    """Store contract records as ``table`` at ``path``, bucketed by CI code, and return it.

    Lookups over the returned table move only the requests: the records of a code already lie together.
    """
    code = "ContractCI_ConfigurationItemCode"
    scores.repartition(buckets, code).write.option("path", path).bucketBy(buckets, code).sortBy(code).saveAsTable(table)
    return scores.sparkSession.table(table)


def ci_answer_recheck(requests: DataFrame, scores: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The answer that each request got for each id, from the records loaded by then, beside today's answer.

    Records and requests of an id are put in order of time, and running counts over the records give every
    request its answer. No request is compared with single records, however many there are of one id.
    """
    code = "ContractCI_ConfigurationItemCode"
    asked = requests.groupBy("request_id").agg(F.min("requested_at").alias("at"))
    wanted = ci_request_dedup(requests).join(asked, "request_id").select("request_id", "ci_id", "at")
    records = scores.join(wanted.select(F.col("ci_id").alias(code)).distinct(), code, "left_semi")
    active, scored = _active(), _scored()
    moment = lambda at, place: F.struct(at.alias("at"), F.lit(place).alias("place")).alias("moment")
    loads = records.groupBy(F.col(code).alias("ci_id"), moment(F.col("loaded_at"), 0)).agg(
        F.count("*").alias("records"), F.count_if(active).alias("active"), F.count_if(scored).alias("scored"),
        F.coalesce(F.sum(F.when(scored, F.col("Health_Score"))), F.lit(0.0)).alias("total"),
    )
    nothing = [F.lit(0).cast("long").alias(c) for c in ("records", "active", "scored")] + [F.lit(0.0).alias("total")]
    # A request comes after the records that were loaded at its very time.
    asks = wanted.select("ci_id", moment(F.col("at"), 1), *nothing).distinct()
    then = with_running_sums(loads.unionByName(asks), ["ci_id"], "moment", ["records", "active", "scored", "total"], num_ranges)
    then = then.where("moment.place = 1").select(
        "ci_id", "moment.at",
        F.when(F.col("records") == 0, NOT_FOUND[0]).when(F.col("active") == 0, INACTIVE[0]).otherwise(SCORED[0]).alias("status_then"),
        F.when((F.col("records") == 0) | (F.col("active") == 0), NOT_FOUND[1]).when(F.col("scored") == 0, NO_SCORES[1]).otherwise(SCORED[1]).alias("score_status_then"),
        F.when(F.col("scored") > 0, F.col("total") / F.col("scored")).alias("health_score_then"),
        F.col("scored").alias("scored_then"),
    )
    one = F.when(F.col("score_status") == SCORED[1], 1).otherwise(0)
    now = ci_health_resolve(records).select(
        "ci_id", F.col("status").alias("status_now"), F.col("score_status").alias("score_status_now"),
        F.col("health_score").alias("health_score_now"), F.coalesce("total_active_records", one).cast("long").alias("scored_now"),
    )
    answers = wanted.join(then, ["ci_id", "at"]).join(now, "ci_id", "left")
    answers = answers.fillna({"status_now": NOT_FOUND[0], "score_status_now": NOT_FOUND[1], "scored_now": 0})
    differs = [F.col(f"{c}_then") != F.col(f"{c}_now") for c in ("status", "score_status", "scored")]
    columns = [f"{c}_{when}" for when in ("then", "now") for c in ("status", "score_status", "health_score", "scored")]
    return answers.select("request_id", "ci_id", *columns, (differs[0] | differs[1] | differs[2]).alias("outdated"))


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ci_requests", ["request_id", "request_pos", "ci_code"])


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "health_scores", SCORE_COLUMNS_IN)


def query_ci_request_dedup(spark: SparkSession, root: str) -> DataFrame:
    return ci_request_dedup(_requests(spark, root))


def query_ci_health_resolve(spark: SparkSession, root: str) -> DataFrame:
    return ci_health_resolve(_scores(spark, root))


def query_ci_health_lookup_run(spark: SparkSession, root: str) -> DataFrame:
    return ci_health_lookup(_requests(spark, root), _scores(spark, root))


def query_ci_answer_recheck(spark: SparkSession, root: str) -> DataFrame:
    requests = read_table(spark, root, "ci_requests", ["request_id", "request_pos", "ci_code", "requested_at"])
    scores = read_table(spark, root, "health_scores", [*SCORE_COLUMNS_IN, "loaded_at"])
    return ci_answer_recheck(requests, scores)


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, views named after the input tables) for the jobs above.

CI_REQUEST_DEDUP_SQL = """SELECT request_id, ci_code AS ci_id, min(request_pos) AS request_pos
FROM ci_requests WHERE ci_code IS NOT NULL GROUP BY request_id, ci_code"""

_RESOLVE_SQL = """r AS (
  SELECT ContractCI_ConfigurationItemCode AS ci_id,
    count_if(coalesce(upper(ContractStatusFlag) = 'ACTIVE', false)) AS n_active,
    count_if(coalesce(upper(ContractStatusFlag) = 'ACTIVE', false) AND Health_Score IS NOT NULL AND NOT isnan(Health_Score)) AS n_scored,
    avg(Health_Score) FILTER (WHERE coalesce(upper(ContractStatusFlag) = 'ACTIVE', false)
      AND Health_Score IS NOT NULL AND NOT isnan(Health_Score)) AS mean_score,
    arg_min(action_plan, record_seq) FILTER (WHERE coalesce(upper(ContractStatusFlag) = 'ACTIVE', false)
      AND Health_Score IS NOT NULL AND NOT isnan(Health_Score) AND action_plan IS NOT NULL) AS first_plan
  FROM health_scores GROUP BY 1
),
res AS (
  SELECT ci_id,
    CASE WHEN n_active = 0 THEN 'Inactive' ELSE 'Active' END AS status,
    CASE WHEN n_scored > 0 THEN mean_score END AS health_score,
    CASE WHEN n_active = 0 THEN 'not_available' WHEN n_scored = 0 THEN 'not_available_score' ELSE 'available' END AS score_status,
    CASE WHEN n_scored > 0 THEN first_plan END AS action_plan,
    CASE WHEN n_scored > 1 THEN n_scored END AS total_active_records
  FROM r
)"""

CI_HEALTH_RESOLVE_SQL = f"""WITH {_RESOLVE_SQL}
SELECT * FROM res"""

CI_HEALTH_LOOKUP_RUN_SQL = f"""WITH {_RESOLVE_SQL},
d AS (SELECT request_id, ci_code AS ci_id, min(request_pos) AS request_pos FROM ci_requests
      WHERE ci_code IS NOT NULL GROUP BY request_id, ci_code)
SELECT d.request_id, d.ci_id, d.request_pos, coalesce(res.status, 'not_available') AS status, res.health_score,
  coalesce(res.score_status, 'not_available') AS score_status, res.action_plan, res.total_active_records
FROM d LEFT JOIN res ON d.ci_id = res.ci_id
UNION ALL
SELECT request_id, NULL, NULL, 'INVALID_REQUEST', NULL, NULL, NULL, NULL FROM ci_requests
GROUP BY request_id HAVING count(ci_code) = 0"""

# Every request is joined with all records of its ids that were loaded by then.
CI_ANSWER_RECHECK_SQL = """WITH wanted AS (
  SELECT DISTINCT request_id, ci_code AS ci_id, asked FROM (
    SELECT *, min(requested_at) OVER (PARTITION BY request_id) AS asked FROM ci_requests) WHERE ci_code IS NOT NULL),
records AS (
  SELECT ContractCI_ConfigurationItemCode AS ci_id, loaded_at, coalesce(upper(ContractStatusFlag) = 'ACTIVE', false) AS active,
    CASE WHEN upper(ContractStatusFlag) = 'ACTIVE' AND NOT isnan(Health_Score) THEN Health_Score END AS score FROM health_scores),
answers AS (
  SELECT request_id, w.ci_id, n.until, count(r.ci_id) AS records, count_if(coalesce(active, false)) AS active, count(score) AS scored, avg(score) AS mean
  FROM wanted w CROSS JOIN (SELECT unnest(['then', 'now']) AS until) n
  LEFT JOIN records r ON r.ci_id = w.ci_id AND (n.until = 'now' OR r.loaded_at <= w.asked) GROUP BY ALL),
told AS (
  SELECT *, CASE WHEN records = 0 THEN 'not_available' WHEN active = 0 THEN 'Inactive' ELSE 'Active' END AS status,
    CASE WHEN active = 0 THEN 'not_available' WHEN scored = 0 THEN 'not_available_score' ELSE 'available' END AS score_status FROM answers)
SELECT request_id, ci_id, t.status AS status_then, t.score_status AS score_status_then, t.mean AS health_score_then, t.scored AS scored_then,
  n.status AS status_now, n.score_status AS score_status_now, n.mean AS health_score_now, n.scored AS scored_now,
  t.status <> n.status OR t.score_status <> n.score_status OR t.scored <> n.scored AS outdated
FROM (SELECT * FROM told WHERE until = 'then') t JOIN (SELECT * FROM told WHERE until = 'now') n USING (request_id, ci_id)"""
