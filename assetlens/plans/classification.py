"""License classification: new license names -> family and tier -> config or review.

Flow of a run: the distinct inventory names that are neither configured nor queued for
review are classified (offline from keywords, or from stored model replies), confident
results are upserted into the tier config and the rest appended to the review queue,
approved reviews and manual overrides are promoted into the config, and finally every
inventory row takes its family and tier from the config.

Everything is a DataFrame job. Names are deduplicated with one aggregation before any
classification, the config is joined by exact name (broadcast only below a checked row
count), and model replies are parsed with Spark's JSON functions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.licenses import OTHER_FAMILY, UNKNOWN_TIER, canonical_name, keyword_classification
from assetlens.functions.replies import json_array_items, json_field
from assetlens.operators.inference import Completion, store_answers, unanswered
from assetlens.operators.joins import bounded_broadcast
from assetlens.operators.spread import spread
from assetlens.session import cut_lineage, run_store, table_path
from assetlens.sources.tables import append_table, overwrite_table, read_stored, read_table, upsert_table

# Confidence at or above which a classification is accepted without human review.
CONFIDENCE_THRESHOLD = 0.70
BATCH_SIZE = 50
# Names per hash shard when cutting names into prompt batches.
NAMES_PER_SHARD = 5000
HUMAN_REVIEWED = "human_reviewed"
UNKNOWN_FAMILY = "UNKNOWN"
DEFAULT_BATCH_ID = "offline-2026-06-30"
DEFAULT_RUN_TS = "2026-06-30 00:00:00"

INVENTORY_COLUMNS = (
    "account_id", "license_name", "license_family", "tier_level",
    "purchased_qty", "used_qty", "transfer_qty", "substituted_qty", "updated_at",
)

SYSTEM_PROMPT = (
    "You classify software license names into a license family and a tier. Families: ISE, DNA, "
    "ROUTING (SD-WAN and routing platforms), CATALYST (hardware-tied C9300, C9600), FIREWALL "
    "(Firepower, ASA), WIRELESS (access points, wireless controllers), OTHER. Tiers: 1 Essentials "
    "(Essentials, Base), 2 Advantage (Advantage, Advanced), 3 Premier (Premier), 0 Unknown. A tier "
    "word decides the tier even when a platform code is present. Answer with a JSON array holding "
    "one object per name: license_name, license_family, tier_level, tier_name, confidence (0-1), "
    "reasoning."
)


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def normalized_config(config: DataFrame) -> DataFrame:
    """Config rows in the canonical column order and types."""
    return config.select(
        F.col("license_name").cast("string"),
        F.col("license_family").cast("string"),
        F.col("tier_level").cast("int"),
        F.col("tier_name").cast("string"),
        F.col("confidence").cast("double"),
        F.col("reasoning").cast("string"),
        F.col("is_active").cast("boolean"),
        F.col("classified_by").cast("string"),
        F.col("classified_at").cast("string"),
    )


def normalized_review(review: DataFrame) -> DataFrame:
    return review.select(
        F.col("license_name").cast("string"),
        F.col("suggested_family").cast("string"),
        F.col("suggested_tier").cast("int"),
        F.col("suggested_name").cast("string"),
        F.col("confidence").cast("double"),
        F.col("reasoning").cast("string"),
        F.col("review_status").cast("string"),
        F.col("created_at").cast("string"),
    )


def unclassified_licenses(
    inventory: DataFrame, config: DataFrame | None = None, review: DataFrame | None = None
) -> DataFrame:
    """Distinct inventory names (exact text) with no config row and no review row."""
    names = inventory.select("license_name").distinct()
    if config is not None:
        names = names.join(config.select("license_name"), on="license_name", how="left_anti")
    if review is not None:
        names = names.join(review.select("license_name"), on="license_name", how="left_anti")
    return names


def license_keyword_classify(names: DataFrame) -> DataFrame:
    """Family, tier and confidence of each name from its keywords; names returned as given."""
    return names.select("license_name", *keyword_classification(F.col("license_name")))


def license_name_batches(names: DataFrame, batch_size: int = BATCH_SIZE, names_per_shard: int = NAMES_PER_SHARD) -> DataFrame:
    """Cut distinct names into prompt batches of at most ``batch_size`` names.

    Names are spread over hash shards of about ``names_per_shard`` names, numbered within
    their shard and cut every ``batch_size``; so no task ever holds more than one shard
    and every batch except a shard's last is full. ``names_json`` is the batch's names as
    a JSON array, sorted; ``batch_id`` is a hash of it, so equal ids always mean equal names.
    """
    distinct = names.select("license_name").where(F.col("license_name").isNotNull()).distinct()
    total = distinct.count()
    shards = max(1, -(-total // names_per_shard))
    sharded = distinct.withColumn("_shard", F.pmod(F.xxhash64("license_name"), F.lit(shards)))
    in_shard = Window.partitionBy("_shard").orderBy("license_name")
    numbered = sharded.withColumn("_batch", F.floor((F.row_number().over(in_shard) - 1) / F.lit(batch_size)))
    in_batch = Window.partitionBy("_shard", "_batch")
    listed = numbered.withColumn("names_json", F.to_json(F.array_sort(F.collect_list("license_name").over(in_batch))))
    return listed.select("license_name", F.substring(F.sha2("names_json", 256), 1, 24).alias("batch_id"), "names_json")


def classification_prompts(batches: DataFrame) -> DataFrame:
    """One model prompt per batch (system prompt, user prompt and a hash to store replies by)."""
    per_batch = batches.groupBy("batch_id").agg(F.first("names_json").alias("names_json"))
    user = F.concat(
        F.lit("Classify each of these license names. Return one JSON object per name, in a JSON array.\n"),
        F.col("names_json"),
    )
    return per_batch.select(
        "batch_id",
        F.lit(SYSTEM_PROMPT).alias("system_prompt"),
        user.alias("user_prompt"),
        F.sha2(F.concat(F.lit(SYSTEM_PROMPT), user), 256).alias("prompt_hash"),
    )


def classify_with_model(
    spark: SparkSession,
    names: DataFrame,
    complete: Callable[[str, str], Completion | str],
    store: str,
    attempts: int = 3,
    backoff_seconds: float = 4.0,
) -> DataFrame:
    """Ask a model to classify ``names`` in batches of 50 and store its replies once.

    Replies are appended to ``classifier_replies`` under ``store`` in the same shape as
    stored replies (batch_id, requested_names, attempt, reply_text, error_message,
    received_at); batches whose prompt already has a stored successful reply are not
    asked again. A reply that is not a usable JSON array counts as a failed attempt and is
    retried. Returns one classification per batch and name (``classification_responses``
    over the stored replies of these batches).
    """
    batches = cut_lineage(license_name_batches(names))
    prompts = classification_prompts(batches)
    path = table_path(spark, "classifier_replies", store)
    requested = batches.groupBy("batch_id").agg(F.array_sort(F.collect_list("license_name")).alias("requested_names"))
    todo = unanswered(prompts.join(requested, "batch_id"), read_stored(spark, path))

    def usable(text: str) -> bool:
        try:
            root = json.loads(re.sub(r"```[A-Za-z0-9_+\-]*", "", text).strip())
        except ValueError:
            return False
        return isinstance(root, list) or (isinstance(root, dict) and any(isinstance(v, list) for v in root.values()))

    store_answers(todo, path, complete, attempts=attempts, backoff_seconds=backoff_seconds, is_valid=usable)
    mine = spark.read.parquet(path).join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
    return classification_responses(mine)


def classification_responses(replies: DataFrame) -> DataFrame:
    """One classification per batch and requested name from each batch's latest reply.

    The reply (fences removed) must be a JSON array, or an object whose first array-valued
    member is taken. Items naming something that was not requested are ignored; a name
    given twice keeps its first item. Missing fields take defaults (OTHER, 0, Unknown,
    confidence 0.5, empty reasoning); numeric text counts as a number. A requested name
    with no item is OMITTED and an unusable reply makes every requested name FAILED, both
    with OTHER, 0, Unknown and confidence 0. ``received_at`` is the reply's.
    """
    if "received_at" not in replies.columns:
        replies = replies.withColumn("received_at", F.lit(None).cast("timestamp"))
    latest = spread(replies).groupBy("batch_id").agg(
        F.max_by(F.struct("requested_names", "reply_text", "received_at"), "attempt").alias("_r")
    )
    parsed = latest.select(
        "batch_id",
        F.col("_r.received_at").alias("received_at"),
        F.col("_r.requested_names").alias("requested_names"),
        json_array_items(F.col("_r.reply_text"), unwrap_object=True).alias("_items"),
    )
    requested = parsed.select(
        "batch_id", "received_at", F.explode_outer("requested_names").alias("license_name"), F.col("_items").isNotNull().alias("_usable")
    ).where(F.col("license_name").isNotNull())
    requested = requested.groupBy("batch_id", "license_name").agg(F.max("_usable").alias("_usable"), F.max("received_at").alias("received_at"))

    items = parsed.select("batch_id", "requested_names", F.posexplode("_items").alias("_pos", "_item"))
    items = items.select(
        "batch_id",
        "_pos",
        json_field(F.col("_item"), "license_name").alias("license_name"),
        json_field(F.col("_item"), "license_family").alias("license_family"),
        json_field(F.col("_item"), "tier_level", "double").alias("tier_level"),
        json_field(F.col("_item"), "tier_name").alias("tier_name"),
        json_field(F.col("_item"), "confidence", "double").alias("confidence"),
        json_field(F.col("_item"), "reasoning").alias("reasoning"),
        "requested_names",
    ).where(F.array_contains("requested_names", F.col("license_name")))
    first_items = items.groupBy("batch_id", "license_name").agg(
        F.min_by(
            F.struct("license_family", "tier_level", "tier_name", "confidence", "reasoning"), "_pos"
        ).alias("_i")
    )
    joined = requested.join(first_items, on=["batch_id", "license_name"], how="left")
    found = F.col("_i").isNotNull()
    status = F.when(~F.col("_usable"), F.lit("FAILED")).when(~found, F.lit("OMITTED")).otherwise(F.lit("OK"))
    return joined.select(
        "batch_id",
        "license_name",
        F.when(found, F.coalesce("_i.license_family", F.lit(OTHER_FAMILY))).otherwise(F.lit(OTHER_FAMILY)).alias(
            "license_family"
        ),
        F.when(found, F.coalesce(F.col("_i.tier_level").cast("int"), F.lit(UNKNOWN_TIER[0])))
        .otherwise(F.lit(UNKNOWN_TIER[0]))
        .cast("int")
        .alias("tier_level"),
        F.when(found, F.coalesce("_i.tier_name", F.lit(UNKNOWN_TIER[1]))).otherwise(F.lit(UNKNOWN_TIER[1])).alias(
            "tier_name"
        ),
        F.when(found, F.coalesce("_i.confidence", F.lit(0.5))).otherwise(F.lit(0.0)).cast("double").alias("confidence"),
        F.when(found, F.coalesce("_i.reasoning", F.lit(""))).otherwise(F.lit("")).alias("reasoning"),
        status.alias("status"),
        "received_at",
    )


def confidence_routing(
    classified: DataFrame, batch_id: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Destination of each classification: CONFIG at or above ``threshold``, else REVIEW (PENDING)."""
    to_config = F.col("confidence") >= F.lit(threshold)
    return classified.select(
        "license_name",
        F.when(to_config, F.lit("CONFIG")).otherwise(F.lit("REVIEW")).alias("destination"),
        "license_family",
        F.col("tier_level").cast("int").alias("tier_level"),
        F.col("confidence").cast("double").alias("confidence"),
        F.when(~to_config, F.lit("PENDING")).alias("review_status"),
        F.when(to_config, F.lit(f"llm-batch:{batch_id}")).alias("classified_by"),
        *[c for c in ("tier_name", "reasoning", "batch_id", "received_at") if c in classified.columns],
    )


def write_routed(routed: DataFrame, config_path: str, review_path: str, run_ts: str) -> None:
    """Upsert CONFIG rows into the tier config and append REVIEW rows to the review queue.

    Of several CONFIG rows of one name the one from the latest reply counts (columns received_at and
    batch_id, where given).
    """
    stamp = F.date_format(_ts(run_ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    tier_name = F.col("tier_name") if "tier_name" in routed.columns else F.lit(UNKNOWN_TIER[1])
    reasoning = F.col("reasoning") if "reasoning" in routed.columns else F.lit(None).cast("string")
    to_config = routed.where(F.col("destination") == "CONFIG")
    if "received_at" in routed.columns:
        newest = F.max_by(F.struct(*routed.columns), F.struct("received_at", "batch_id"))
        to_config = to_config.groupBy("license_name").agg(newest.alias("row")).select("row.*")
    config_rows = to_config.select(
        "license_name",
        "license_family",
        "tier_level",
        tier_name.alias("tier_name"),
        "confidence",
        reasoning.alias("reasoning"),
        F.lit(True).alias("is_active"),
        "classified_by",
        stamp.alias("classified_at"),
    )
    upsert_table(config_rows, config_path, ["license_name"])
    review_rows = routed.where(F.col("destination") == "REVIEW").select(
        "license_name",
        F.col("license_family").alias("suggested_family"),
        F.col("tier_level").alias("suggested_tier"),
        tier_name.alias("suggested_name"),
        "confidence",
        reasoning.alias("reasoning"),
        "review_status",
        stamp.alias("created_at"),
    )
    append_table(review_rows, review_path)


def promote_reviews(config: DataFrame, review: DataFrame, overrides: DataFrame) -> DataFrame:
    """The whole new tier config after applying approved reviews and manual overrides.

    An APPROVED review (exact text) contributes its latest suggestion per name; an override
    beats a review of the same name. A promoted name already configured keeps its
    reasoning, activity and classification time; a new one is active with neither.
    Promoted rows are human-reviewed with confidence 1.0; other config rows are unchanged.
    """
    approved = (
        review.where(F.col("review_status") == "APPROVED")
        .select(
            "license_name",
            F.struct(
                F.col("suggested_family").alias("license_family"),
                F.col("suggested_tier").cast("int").alias("tier_level"),
                F.col("suggested_name").alias("tier_name"),
            ).alias("_s"),
            F.struct(F.try_to_timestamp("created_at").alias("t"), F.col("created_at").alias("c")).alias("_at"),
        )
        .groupBy("license_name")
        .agg(F.max_by("_s", "_at").alias("_s"))
        .select("license_name", F.lit(1).alias("_prio"), "_s")
    )
    manual = overrides.select(
        "license_name",
        F.lit(0).alias("_prio"),
        F.struct(
            "license_family", F.col("tier_level").cast("int").alias("tier_level"), "tier_name"
        ).alias("_s"),
    )
    sources = approved.unionByName(manual).groupBy("license_name").agg(F.min_by("_s", "_prio").alias("_s"))
    current = normalized_config(config).withColumn("_configured", F.lit(True))
    merged = current.join(sources, on="license_name", how="full_outer")
    promoted = F.col("_s").isNotNull()
    existing = F.col("_configured").isNotNull()
    return merged.select(
        "license_name",
        F.when(promoted, F.col("_s.license_family")).otherwise(F.col("license_family")).alias("license_family"),
        F.when(promoted, F.col("_s.tier_level")).otherwise(F.col("tier_level")).alias("tier_level"),
        F.when(promoted, F.col("_s.tier_name")).otherwise(F.col("tier_name")).alias("tier_name"),
        F.when(promoted, F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        "reasoning",
        F.when(existing, F.col("is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.when(promoted, F.lit(HUMAN_REVIEWED)).otherwise(F.col("classified_by")).alias("classified_by"),
        "classified_at",
    )


def enrich_inventory_tiers(inventory: DataFrame, config: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Every inventory row with family and tier from the config row of its exact name.

    Active or not, the config decides; a name without a config row is UNKNOWN, tier 0.
    ``updated_at`` becomes ``run_ts`` on every row.
    """
    tiers = bounded_broadcast(
        config.select(
            F.col("license_name").alias("_name"),
            F.col("license_family").alias("_family"),
            F.col("tier_level").cast("int").alias("_tier"),
        )
    )
    joined = inventory.join(tiers, on=inventory["license_name"] == F.col("_name"), how="left")
    return joined.select(
        "account_id",
        "license_name",
        F.when(F.col("_name").isNotNull(), F.col("_family")).otherwise(F.lit(UNKNOWN_FAMILY)).alias("license_family"),
        F.when(F.col("_name").isNotNull(), F.col("_tier")).otherwise(F.lit(0)).cast("int").alias("tier_level"),
        F.col("purchased_qty").cast("int"),
        F.col("used_qty").cast("int"),
        F.col("transfer_qty").cast("int"),
        F.col("substituted_qty").cast("int"),
        _ts(run_ts).alias("updated_at"),
    )


def license_name_reconcile(inventory: DataFrame, config: DataFrame) -> DataFrame:
    """Each inventory name with the configured name that it stands for, despite case and spacing.

    A configured name that is the very same is an EXACT match. Otherwise names that agree but for case
    and white space are a SPELLING match, the first of them in code point order; else NONE.
    """
    named = config.select(
        F.col("license_name").alias("config_name"), F.col("license_family"), F.col("tier_level").cast("int").alias("tier_level")
    )
    row = F.struct("config_name", "license_family", "tier_level")
    spellings = named.groupBy(canonical_name(F.col("config_name")).alias("_key")).agg(F.min(row).alias("_spelled"))
    same = named.select(F.col("config_name").alias("license_name"), row.alias("_same"))
    names = inventory.groupBy("license_name").agg(F.count("*").alias("inventory_rows"))
    joined = names.withColumn("_key", canonical_name(F.col("license_name")))
    joined = joined.join(bounded_broadcast(same), "license_name", "left").join(bounded_broadcast(spellings), "_key", "left")
    kind = F.when(F.col("_same").isNotNull(), "EXACT").when(F.col("_spelled").isNotNull(), "SPELLING").otherwise("NONE")
    return joined.withColumn("_match", F.coalesce("_same", "_spelled")).select(
        "license_name", kind.alias("match_kind"), "_match.config_name", "_match.license_family", "_match.tier_level", "inventory_rows"
    )


def _stored_or_seed(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    stored = read_stored(spark, path)
    if stored is None:
        overwrite_table(seed, path)
        stored = spark.read.parquet(path)
    return stored


def run_license_classification(
    spark: SparkSession,
    inventory: DataFrame,
    config: DataFrame,
    review: DataFrame,
    overrides: DataFrame,
    store: str,
    batch_id: str = DEFAULT_BATCH_ID,
    run_ts: str = DEFAULT_RUN_TS,
    complete: Callable[[str, str], Completion | str] | None = None,
) -> DataFrame:
    """Classify new names, route them, promote reviews and overrides, enrich inventory.

    Names are classified by keyword rules, or by a model when ``complete`` is given (its
    replies are stored under ``store`` and read back, so reruns do not ask again).

    The tier config, review queue and enriched inventory are kept under ``store``; the
    first run seeds config and review from the given tables. Returns the names routed in
    this run (none on a rerun, since they are then configured or queued).
    """
    config_path = table_path(spark, "tier_config", store)
    review_path = table_path(spark, "tier_review", store)
    current_config = _stored_or_seed(spark, config_path, normalized_config(config))
    current_review = _stored_or_seed(spark, review_path, normalized_review(review))

    new_names = unclassified_licenses(inventory, current_config, current_review)
    if complete is None:
        classified = license_keyword_classify(new_names)
    else:
        classified = classify_with_model(spark, new_names, complete, store)
    routed = cut_lineage(confidence_routing(classified, batch_id))
    write_routed(routed, config_path, review_path, run_ts)

    promoted = cut_lineage(promote_reviews(spark.read.parquet(config_path), spark.read.parquet(review_path), overrides))
    overwrite_table(promoted, config_path)
    enriched = enrich_inventory_tiers(inventory, spark.read.parquet(config_path), run_ts)
    overwrite_table(enriched, table_path(spark, "license_inventory", store))
    return routed.select("license_name", "license_family", "tier_level", "confidence", "destination")


# ----------------------------------------------------------------------------------------
# Jobs over the raw tables.


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "license_inventory", INVENTORY_COLUMNS)


def _config(spark: SparkSession, root: str) -> DataFrame:
    return normalized_config(read_table(spark, root, "tier_config"))


def _review(spark: SparkSession, root: str) -> DataFrame:
    return normalized_review(read_table(spark, root, "tier_review"))


def _overrides(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tier_overrides", ["license_name", "license_family", "tier_level", "tier_name"])


def query_unclassified_licenses(spark: SparkSession, root: str) -> DataFrame:
    return unclassified_licenses(_inventory(spark, root), _config(spark, root), _review(spark, root))


def query_license_keyword_classify(spark: SparkSession, root: str) -> DataFrame:
    names = read_table(spark, root, "license_inventory", ["license_name"]).distinct()
    return license_keyword_classify(names)


def query_license_name_batches(spark: SparkSession, root: str) -> DataFrame:
    return license_name_batches(query_unclassified_licenses(spark, root))


def query_classification_responses(spark: SparkSession, root: str) -> DataFrame:
    return classification_responses(read_table(spark, root, "classifier_replies")).drop("received_at")


def query_confidence_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route all stored replies' classifications, into copies of the tier config and the review queue."""
    store = run_store(spark, "confidence-routing")
    config_path, review_path = table_path(spark, "tier_config", store), table_path(spark, "tier_review", store)
    overwrite_table(_config(spark, root), config_path)
    overwrite_table(_review(spark, root), review_path)
    responses = classification_responses(read_table(spark, root, "classifier_replies"))
    routed = cut_lineage(confidence_routing(responses, DEFAULT_BATCH_ID))
    write_routed(routed, config_path, review_path, DEFAULT_RUN_TS)
    return routed.drop("tier_name", "reasoning", "batch_id", "received_at")


def query_promote_reviews(spark: SparkSession, root: str) -> DataFrame:
    return promote_reviews(_config(spark, root), _review(spark, root), _overrides(spark, root))


def query_enrich_inventory_tiers(spark: SparkSession, root: str) -> DataFrame:
    return enrich_inventory_tiers(_inventory(spark, root), _config(spark, root), DEFAULT_RUN_TS)


def query_license_name_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return license_name_reconcile(_inventory(spark, root), _config(spark, root))


def query_license_classification_run(spark: SparkSession, root: str) -> DataFrame:
    return run_license_classification(
        spark,
        _inventory(spark, root),
        _config(spark, root),
        _review(spark, root),
        _overrides(spark, root),
        run_store(spark, "license-classification"),
    )


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB, views named after the input tables) for the jobs above.

UNCLASSIFIED_LICENSES_SQL = """SELECT DISTINCT license_name FROM license_inventory
WHERE license_name NOT IN (SELECT license_name FROM tier_config WHERE license_name IS NOT NULL)
  AND license_name NOT IN (SELECT license_name FROM tier_review WHERE license_name IS NOT NULL)"""


def _keyword_sql(words: tuple[str, ...]) -> str:
    alternatives = "|".join(w.replace("-", "\\-") for w in words)
    return f"regexp_matches(license_name, '(^|[^A-Za-z0-9_])({alternatives})([^A-Za-z0-9_]|$)', 'i')"


def _classify_sql(source: str) -> str:
    from assetlens.functions.licenses import FAMILY_KEYWORDS, TIER_KEYWORDS

    family = " ".join(f"WHEN {_keyword_sql(w)} THEN '{f}'" for f, w in FAMILY_KEYWORDS)
    level = " ".join(f"WHEN {_keyword_sql(w)} THEN {lvl}" for lvl, _, w in TIER_KEYWORDS)
    tier_name = " ".join(f"WHEN {_keyword_sql(w)} THEN '{n}'" for _, n, w in TIER_KEYWORDS)
    return f"""SELECT license_name,
  coalesce(CASE {family} END, 'OTHER') AS license_family,
  coalesce(CASE {level} END, 0)::INTEGER AS tier_level,
  coalesce(CASE {tier_name} END, 'Unknown') AS tier_name,
  CASE ((CASE {family} END) IS NOT NULL)::INT + ((CASE {level} END) IS NOT NULL)::INT
    WHEN 2 THEN 0.9 WHEN 1 THEN 0.5 ELSE 0.0 END AS confidence
FROM ({source})"""


LICENSE_KEYWORD_CLASSIFY_SQL = _classify_sql("SELECT DISTINCT license_name FROM license_inventory")

LICENSE_CLASSIFICATION_RUN_SQL = f"""SELECT license_name, license_family, tier_level, confidence,
  CASE WHEN confidence >= 0.70 THEN 'CONFIG' ELSE 'REVIEW' END AS destination
FROM ({_classify_sql(UNCLASSIFIED_LICENSES_SQL)})"""

# \s is ASCII here, so the other white space of Unicode is listed.
_CANONICAL_SQL = r"lower(trim(regexp_replace({}, '[\s\x0B\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'), ' '))"

LICENSE_NAME_RECONCILE_SQL = f"""WITH names AS (
  SELECT license_name, count(*) AS inventory_rows FROM license_inventory GROUP BY license_name),
matched AS (
  SELECT n.*, coalesce(
    (SELECT c.license_name FROM tier_config c WHERE c.license_name = n.license_name),
    (SELECT min(c.license_name) FROM tier_config c WHERE {_CANONICAL_SQL.format("c.license_name")} = {_CANONICAL_SQL.format("n.license_name")})) AS config_name
  FROM names n)
SELECT m.license_name, CASE WHEN config_name IS NULL THEN 'NONE' WHEN config_name = m.license_name THEN 'EXACT' ELSE 'SPELLING' END AS match_kind,
  config_name, c.license_family, c.tier_level, inventory_rows
FROM matched m LEFT JOIN tier_config c ON c.license_name = m.config_name"""

PROMOTE_REVIEWS_SQL = """WITH approved AS (
  SELECT license_name, arg_max(suggested_family, created_at) AS license_family,
         arg_max(suggested_tier, created_at) AS tier_level, arg_max(suggested_name, created_at) AS tier_name
  FROM tier_review WHERE review_status = 'APPROVED' GROUP BY license_name
), src AS (
  SELECT license_name, license_family, tier_level, tier_name FROM tier_overrides
  UNION ALL
  SELECT a.license_name, a.license_family, a.tier_level, a.tier_name FROM approved a
  WHERE a.license_name NOT IN (SELECT license_name FROM tier_overrides)
)
SELECT coalesce(c.license_name, s.license_name) AS license_name,
  CASE WHEN s.license_name IS NOT NULL THEN s.license_family ELSE c.license_family END AS license_family,
  CASE WHEN s.license_name IS NOT NULL THEN s.tier_level ELSE c.tier_level END AS tier_level,
  CASE WHEN s.license_name IS NOT NULL THEN s.tier_name ELSE c.tier_name END AS tier_name,
  CASE WHEN s.license_name IS NOT NULL THEN 1.0 ELSE c.confidence::DOUBLE END AS confidence,
  c.reasoning,
  CASE WHEN c.license_name IS NOT NULL THEN c.is_active ELSE true END AS is_active,
  CASE WHEN s.license_name IS NOT NULL THEN 'human_reviewed' ELSE c.classified_by END AS classified_by,
  c.classified_at
FROM tier_config c FULL OUTER JOIN src s ON c.license_name = s.license_name"""

ENRICH_INVENTORY_TIERS_SQL = """SELECT i.account_id, i.license_name,
  CASE WHEN c.license_name IS NULL THEN 'UNKNOWN' ELSE c.license_family END AS license_family,
  CASE WHEN c.license_name IS NULL THEN 0 ELSE c.tier_level END AS tier_level,
  i.purchased_qty, i.used_qty, i.transfer_qty, i.substituted_qty,
  TIMESTAMP '2026-06-30 00:00:00' AS updated_at
FROM license_inventory i LEFT JOIN tier_config c ON i.license_name = c.license_name"""
