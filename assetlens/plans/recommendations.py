"""Recommendations: model replies -> validated recommendations -> matching assets -> drill-down.

Each company and persona gets a model reply holding a JSON array of recommendations, each
with a filter definition over the asset risk features. This module turns the stored
replies into validated recommendation rows with stable ids, links every recommendation to
the assets its filter selects (one join for all recommendations at once, the filters
evaluated as data), ranks those assets for drill-down, expires older recommendations and
keeps an audit row per model call. ``run_asset_intelligence`` is the daily run.

Scale notes: the recommendation table is small next to the asset features (a few dozen
rows per company and day), so the link join broadcasts it behind a row-count check and
the asset side is never shuffled for it; drill-down ranks use range-partitioned counting
(``with_positions``) so a recommendation matching a very large company never lands in one
task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.functions.numbers import number
from assetlens.functions.replies import FENCE_PATTERN, json_array_items, json_keys
from assetlens.functions.rules import (
    ALLOWED_FIELDS,
    condition_slots,
    filter_matches,
    parse_filters,
    skipped_count,
    slot_count,
    slot_values,
    slots_match,
)
from assetlens.operators.inference import Completion, store_answers, unanswered
from assetlens.operators.joins import bounded_broadcast
from assetlens.operators.layout import files_read, write_for_lookups
from assetlens.operators.positions import with_positions
from assetlens.operators.spread import spread
from assetlens.plans.assets import ingest_assets
from assetlens.plans.history import assets_as_of
from assetlens.plans.intelligence import (
    DEFAULT_RUN_DATE,
    company_metrics,
    persona_prompts,
    risk_feature_snapshot,
)
from assetlens.session import cut_lineage, run_store, stored_rows, table_path
from assetlens.sources.tables import (
    append_table,
    read_single_csv,
    read_stored,
    read_table,
    replace_groups,
    replace_partitions,
    rewrite_clustered,
    write_single_csv,
)

REQUIRED_KEYS = (
    "title", "recommendation_text", "action_label", "priority", "category",
    "metric_value", "metric_unit", "metric_label", "filter_definition",
)
PRIORITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
DEFAULT_PRIORITY = "MEDIUM"
# Category of a recommendation and the asset column its drill-down is sorted by.
CATEGORY_SORT_COLUMNS = (
    ("EOL", "eol_days_remaining"),
    ("EOS", "eos_days_remaining"),
    ("EOS_SUPPORT", "eos_support_days_remaining"),
    ("CONTRACT", "contract_days_remaining"),
    ("ENERGY", "estimated_energy_use_kwh"),
    ("CO2", "carbon_usage_kg"),
    ("COMPOSITE", "eol_days_remaining"),
)
DEFAULT_CATEGORY = "COMPOSITE"
TITLE_CHARS = 80
MAX_ERROR_CHARS = 2000
ACTIVE, EXPIRED = "ACTIVE", "EXPIRED"
# Rows of recommendations the link join ships to every executor at most: with ids, keys
# and the typed condition slots a row is a few hundred bytes, so this stays near 100 MB.
# Above it the join shuffles on company and date, except for companies with very many assets.
MAX_BROADCAST_RECOMMENDATIONS = 400_000
# Assets of a company above which it is not left to one task of that shuffle.
LARGE_COMPANY_ASSETS = 100_000
# Reply keys (company, persona, date, attempt) joined back to the replies by broadcast at
# most (about 60 bytes each).
MAX_BROADCAST_REPLY_KEYS = 2_000_000
# Matched assets above which one recommendation is ranked without a single-task window.
HOT_RECOMMENDATION_ROWS = 1_000_000

# First of the two dates that progress is reported between.
DEFAULT_FROM_DATE = "2026-06-24"

REPLY_KEY = ("company_id", "persona_code", "run_date")
DRILLDOWN_COLUMNS = ("serial_number", "asset_name", "metric_value", "metric_col_name", "sort_rank")


def _date(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def latest_replies(replies: DataFrame) -> DataFrame:
    """The highest attempt per (company, persona, run date), with the number of attempts.

    Only the keys and attempt numbers are aggregated; the reply rows themselves are kept
    where they are (a broadcast join against the per-key maximum, behind a row check), so
    the parsing that follows runs in the input's own partitions.
    """
    rows = spread(replies)
    best = rows.groupBy(*REPLY_KEY).agg(
        F.max("attempt").alias("attempt"), F.count_distinct("attempt").cast("int").alias("attempts")
    )
    return rows.join(bounded_broadcast(best, MAX_BROADCAST_REPLY_KEYS), on=[*REPLY_KEY, "attempt"], how="inner")


def parsed_replies(replies: DataFrame) -> DataFrame:
    """Latest replies with ``_items``: the item JSON texts, NULL for an unusable reply.

    Code fences are removed anywhere; the rest must be one JSON array (a wrapping object
    counts as unusable). Both the recommendation items and the audit log read this, so a
    run parses each reply once.
    """
    return latest_replies(replies).withColumn("_items", json_array_items(F.col("reply_text")))


def recommendation_responses(replies: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per recommendation item of each latest reply, or one failure row per unusable reply.

    An empty array gives no rows. ``parsed`` (from ``parsed_replies``) skips parsing again.
    """
    latest = parsed_replies(replies) if parsed is None else parsed
    parse_ok = F.col("_items").isNotNull()
    # An unusable reply explodes to one placeholder element, an empty array to none.
    elements = F.when(parse_ok, F.col("_items")).otherwise(F.array(F.lit(None).cast("string")))
    error = (
        F.when(parse_ok, F.lit(None).cast("string"))
        .when(F.col("reply_text").isNull(), F.lit("no reply"))
        .otherwise(F.lit("reply is not a JSON array"))
    )
    exploded = latest.select(
        *REPLY_KEY, parse_ok.alias("parse_ok"), error.alias("error_message"),
        F.posexplode(elements).alias("_pos", "_item"),
    )
    return exploded.select(
        *REPLY_KEY,
        F.when(F.col("parse_ok"), F.col("_pos")).cast("int").alias("item_pos"),
        F.when(F.col("parse_ok"), F.col("_item")).alias("item_json"),
        "parse_ok",
        "error_message",
    )


def recommendation_id(company: F.Column, persona: F.Column, day: F.Column, pos: F.Column) -> F.Column:
    """Stable id: equal for equal (company, persona, date, position), different otherwise."""
    return F.sha2(F.to_json(F.struct(company.alias("c"), persona.alias("p"), day.cast("string").alias("d"), pos.alias("i"))), 256)


def recommendation_validate(responses: DataFrame) -> DataFrame:
    """Validated recommendations from parsed items.

    Kept: JSON objects holding all nine required keys (values may be null) whose
    metric_value is null, empty, a number or numeric text. Priority and category are
    upper-cased and mapped to known values; the category picks the drill-down sort
    column; the title is cut to 80 characters; a missing metric value is 0; a filter
    definition given as text is parsed first and kept as JSON text.
    """
    # Only usable replies have items. A filter on ``parse_ok`` would move below the spreading of the
    # replies over tasks and parse each reply there as well.
    items = responses.where("item_json IS NOT NULL")
    # ``inline`` keeps what was read as columns. From a plain selection, the filter below would take a copy of the reading for
    # each time that it mentions a field.
    reading = F.struct(F.try_parse_json("item_json").alias("_v"), json_keys(F.col("item_json")).alias("_keys"))
    read = items.select(*REPLY_KEY, "item_pos", "item_json", F.inline(F.array(reading)))
    texts = [key for key in REQUIRED_KEYS if key != "filter_definition"]
    fields = F.try_variant_get("_v", "$", f"struct<{', '.join(f'{key}: string' for key in texts)}, filter_definition: variant>")
    # The second reading serves items that repeat a key.
    member = lambda key: F.get_json_object("item_json", f"$.{key}")
    repeated = F.struct(*[member(key).alias(key) for key in texts], F.try_parse_json(member("filter_definition")).alias("filter_definition"))
    fields = F.coalesce(fields, F.when(F.col("_v").isNull(), repeated))
    parsed = read.select(*REPLY_KEY, "item_pos", "_keys", F.inline(F.array(fields)))

    metric_text = F.col("metric_value")
    metric_blank = metric_text.isNull() | (F.regexp_replace(metric_text, r"^\s+|\s+$", "") == "")
    metric_number = number(metric_text)
    has_keys = F.size(F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), F.col("_keys"))) == 0
    kept = parsed.where(F.col("_keys").isNotNull() & has_keys & (metric_blank | metric_number.isNotNull()))

    priority = F.upper("priority")
    category = F.upper("category")
    category = F.when(category.isin(*[c for c, _ in CATEGORY_SORT_COLUMNS]), category).otherwise(F.lit(DEFAULT_CATEGORY))
    sort_col = None
    for cat, column in CATEGORY_SORT_COLUMNS:
        sort_col = F.when(category == cat, F.lit(column)) if sort_col is None else sort_col.when(category == cat, F.lit(column))
    definition = F.col("filter_definition")
    definition_json = F.when(
        F.schema_of_variant(definition) == "STRING",
        F.coalesce(F.to_json(F.try_parse_json(F.try_variant_get(definition, "$", "string"))), F.try_variant_get(definition, "$", "string")),
    ).otherwise(F.to_json(definition))
    return kept.select(
        recommendation_id(F.col("company_id"), F.col("persona_code"), F.col("run_date"), F.col("item_pos")).alias(
            "recommendation_id"
        ),
        "company_id",
        "persona_code",
        F.col("run_date").alias("computed_date"),
        "item_pos",
        F.substring("title", 1, TITLE_CHARS).alias("title"),
        "recommendation_text",
        "action_label",
        F.when(priority.isin(*PRIORITIES), priority).otherwise(F.lit(DEFAULT_PRIORITY)).alias("priority"),
        category.alias("category"),
        F.when(metric_blank, F.lit(0.0)).otherwise(metric_number).alias("metric_value"),
        "metric_unit",
        "metric_label",
        definition_json.alias("filter_definition"),
        sort_col.alias("sort_metric_col"),
        F.lit(ACTIVE).alias("status"),
    )


def asset_rule_filter(snapshot: DataFrame, company_id: str, filter_definition: str) -> DataFrame:
    """Snapshot rows of one company matching one filter definition, with the skipped-condition count."""
    conditions = parse_filters(F.lit(filter_definition))
    company = snapshot.where(F.col("company_id") == F.lit(company_id))
    return company.where(filter_matches(conditions, snapshot.columns)).select(
        "company_id", "serial_number", skipped_count(conditions, snapshot.columns).alias("skipped_conditions")
    )


def _metric_of(sort_col: F.Column) -> F.Column:
    expr = None
    for _, column in CATEGORY_SORT_COLUMNS:
        value = F.col(column).cast("double")
        expr = F.when(sort_col == column, value) if expr is None else expr.when(sort_col == column, value)
    return expr


def _window_ranks(linked: DataFrame) -> DataFrame:
    in_rec = Window.partitionBy("recommendation_id").orderBy(
        F.col("metric_value").asc_nulls_last(), "serial_number", F.col("asset_name").asc_nulls_first()
    )
    return linked.withColumn("sort_rank", (F.row_number().over(in_rec) - 1).cast("int"))


def drilldown_ranks(linked: DataFrame, hot_rows: int = HOT_RECOMMENDATION_ROWS) -> DataFrame:
    """Add ``sort_rank``: 0-based position by metric ascending (NULLs last), serial, then name.

    Most recommendations match a modest number of assets and are ranked with a window per
    recommendation. A recommendation matching more than ``hot_rows`` assets (one very
    large company) would put all of them in one task, so those few are ranked with
    range-partitioned counting instead; their ids come from a per-recommendation count,
    which is at most (all rows / ``hot_rows``) ids and is broadcast.
    """
    counts = linked.groupBy("recommendation_id").agg(F.count(F.lit(1)).alias("_rows"))
    hot_ids = counts.where(F.col("_rows") > hot_rows).select("recommendation_id")
    if not hot_ids.limit(1).count():
        return _window_ranks(linked)
    hot = F.broadcast(hot_ids)
    normal = linked.join(hot, "recommendation_id", "left_anti")
    ranked = _window_ranks(normal)
    big = linked.join(hot, "recommendation_id", "left_semi")
    order = [F.struct(F.col("metric_value").isNull().alias("n"), F.col("metric_value").alias("v")), F.col("serial_number")]
    placed = with_positions(big, order, "_pos", by=["recommendation_id"])
    tie = Window.partitionBy("recommendation_id", "_pos").orderBy(F.col("asset_name").asc_nulls_first())
    big_ranked = placed.withColumn("sort_rank", (F.col("_pos") - 1 + F.row_number().over(tie) - 1).cast("int")).drop("_pos")
    return ranked.unionByName(big_ranked)


def filter_slots(recommendations: DataFrame, columns: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Recommendations that have a filter, laid out for ``slots_match`` on ``columns``, and their numbers of slots."""
    parsed = recommendations.select(
        "recommendation_id",
        F.col("company_id").alias("_company"),
        "persona_code",
        F.col("computed_date").alias("_date"),
        "sort_metric_col",
        parse_filters(F.col("filter_definition")).alias("_conditions"),
    ).where(F.size("_conditions") > 0)
    parsed = stored_rows(parsed)
    slots = slot_count(parsed, "_conditions", columns)
    recs = parsed.select(
        "recommendation_id", "_company", "persona_code", "_date", "sort_metric_col",
        *condition_slots(F.col("_conditions"), slots, columns),
    )
    return recs, slots


def join_recommendations(
    assets: DataFrame, recs: DataFrame, on: list[F.Column], max_broadcast: int = MAX_BROADCAST_RECOMMENDATIONS, large_company: int = LARGE_COMPANY_ASSETS
) -> DataFrame:
    """Join ``assets`` with the recommendations of ``filter_slots`` that ``on`` selects.

    More than ``max_broadcast`` recommendations are joined by a shuffle on the company. Companies with more
    than ``large_company`` assets would each be one task there. They are few, so their recommendations are
    sent to the assets all the same.
    """
    if recs.limit(max_broadcast + 1).count() <= max_broadcast:
        return assets.join(F.broadcast(recs), on)
    large = assets.groupBy("company_id").count().where(F.col("count") > large_company).select(F.col("company_id").alias("_large"))
    large = F.broadcast(cut_lineage(large))
    in_large, of_large = F.col("company_id") == F.col("_large"), F.col("_company") == F.col("_large")
    few = bounded_broadcast(recs.join(large, of_large, "left_semi"), max_broadcast)
    spread_out = assets.join(large, in_large, "left_semi").join(few, on)
    return assets.join(large, in_large, "left_anti").join(recs, on).unionByName(spread_out)


def matching_assets(recommendations: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every recommendation joined to the assets its filter selects, not ranked yet."""
    assets = spread(snapshot).select(
        "company_id", "serial_number", "asset_name",
        *[c for c in snapshot.columns if c.endswith(("_days_remaining", "_risk_band", "_flag")) or c in ("estimated_energy_use_kwh", "carbon_usage_kg")],
        *(["computed_date"] if "computed_date" in snapshot.columns else []),
    )
    recs, slots = filter_slots(recommendations, assets.columns)
    on = [F.col("company_id") == F.col("_company")]
    if "computed_date" in snapshot.columns:
        on.append(F.col("computed_date") == F.col("_date"))
    on.append(slots_match(slots, F.col("_values")))
    return join_recommendations(assets.withColumn("_values", slot_values(assets.columns)), recs, on).select(
        "recommendation_id",
        "company_id",
        "persona_code",
        "serial_number",
        F.coalesce(F.col("asset_name"), F.lit("N/A")).alias("asset_name"),
        _metric_of(F.col("sort_metric_col")).alias("metric_value"),
        F.col("sort_metric_col").alias("metric_col_name"),
        F.col("_date").alias("snapshot_date"),
    )


def recommendation_assets(
    recommendations: DataFrame, snapshot: DataFrame, hot_rows: int | None = None, store_matches: bool = False
) -> DataFrame:
    """Every recommendation linked to the assets its filter selects, ranked for drill-down.

    ``snapshot`` holds risk feature rows of the recommendations' dates (``computed_date``)
    or undated rows, which then serve every date. ``sort_rank`` is the 0-based position by
    the sort metric ascending, NULLs last, then serial number; exact ties get consecutive
    ranks. With ``store_matches`` the assets are matched once, however often the result is read.
    """
    hot_rows = HOT_RECOMMENDATION_ROWS if hot_rows is None else hot_rows
    linked = matching_assets(recommendations, snapshot)
    if store_matches:
        ranked = drilldown_ranks(stored_rows(linked), hot_rows)
    else:
        # Only a company with more than ``hot_rows`` assets can have a recommendation that matches so many.
        large = cut_lineage(snapshot.groupBy("company_id").count().where(F.col("count") > hot_rows).select("company_id"))
        if large.isEmpty():
            ranked = _window_ranks(linked)
        else:
            of_large = stored_rows(linked.join(F.broadcast(large), "company_id", "left_semi"))
            others = linked.join(F.broadcast(large), "company_id", "left_anti")
            ranked = _window_ranks(others).unionByName(drilldown_ranks(of_large, hot_rows))
    return ranked.select(
        F.sha2(F.concat_ws("#", "recommendation_id", F.col("sort_rank").cast("string")), 256).alias("rec_asset_id"),
        "recommendation_id", "company_id", "persona_code", "serial_number", "asset_name",
        "metric_value", "metric_col_name", "sort_rank", "snapshot_date",
    )


def recommendation_progress(recommendations: DataFrame, assets: DataFrame, from_date=DEFAULT_FROM_DATE, to_date=DEFAULT_RUN_DATE) -> DataFrame:
    """How many of each recommendation's assets were resolved, remain or came on between two dates.

    Each date has its own snapshot, of the newest record of every asset up to then. ``added_new`` counts the
    assets that came on and had no record on the first date.
    """
    # Each asset is one row with what was known of it on both dates, so that both are tested and counted at once.
    fields = list(ALLOWED_FIELDS)
    states = [
        risk_feature_snapshot(assets_as_of(assets, day), day).select("company_id", "serial_number", F.struct(*fields).alias(at))
        for day, at in ((from_date, "before"), (to_date, "after"))
    ]
    both = states[0].join(states[1], ["company_id", "serial_number"], "full")
    both = stored_rows(both.select(
        "company_id", *[F.when(F.col(at).isNotNull(), slot_values(fields, lambda name: F.col(at)[name])).alias(at) for at in ("before", "after")]
    ))
    recs, slots = filter_slots(recommendations, fields)
    selected = lambda at: F.col(at).isNotNull() & slots_match(slots, F.col(at))
    pairs = join_recommendations(spread(both), recs, [F.col("company_id") == F.col("_company")]).select(
        "recommendation_id", selected("before").alias("in_before"), selected("after").alias("in_after"), F.col("before").isNull().alias("is_new")
    )
    before, after = F.col("in_before"), F.col("in_after")
    counts = pairs.groupBy("recommendation_id").agg(
        F.count_if(before).alias("matched_before"), F.count_if(after).alias("matched_after"), F.count_if(before & after).alias("remaining"),
        F.count_if(before & ~after).alias("resolved"), F.count_if(after & ~before).alias("added"),
        F.count_if(after & F.col("is_new")).alias("added_new"),
    )
    keys = ["recommendation_id", "company_id", "persona_code", "computed_date", "item_pos"]
    return recommendations.select(*keys).join(counts, "recommendation_id", "left").fillna(0, [c for c in counts.columns if c != "recommendation_id"])


def recommendation_asset_counts(recommendations: DataFrame, linked: DataFrame) -> DataFrame:
    counts = linked.groupBy("recommendation_id").agg(F.count(F.lit(1)).alias("_n"))
    return recommendations.select("recommendation_id").join(counts, "recommendation_id", "left").select(
        "recommendation_id", F.coalesce("_n", F.lit(0)).cast("long").alias("asset_count_snapshot")
    )


def expire_recommendations(stored: DataFrame, run_date, company_filter: str | None = None) -> DataFrame:
    """ACTIVE rows older than ``run_date`` (within the company filter) become EXPIRED."""
    older = (F.col("status") == ACTIVE) & (F.col("computed_date") < _date(run_date))
    if company_filter is not None:
        older = older & (F.col("company_id") == F.lit(company_filter))
    return stored.withColumn("status", F.when(older, F.lit(EXPIRED)).otherwise(F.col("status")))


def latest_recommendations(
    stored: DataFrame, company_id: str, persona_code: str, run_date=None, status: str = ACTIVE
) -> DataFrame:
    """A company and persona's recommendations of ``run_date`` or of their latest date, by priority."""
    kept = stored.where(
        (F.col("company_id") == company_id) & (F.col("persona_code") == persona_code) & (F.col("status") == status)
    )
    if run_date is not None:
        kept = kept.where(F.col("computed_date") == _date(run_date))
    else:
        kept = kept.withColumn("_latest", F.max("computed_date").over(Window.partitionBy("company_id", "persona_code")))
        kept = kept.where(F.col("computed_date") == F.col("_latest"))
    rank = F.when(F.col("priority") == "CRITICAL", 0).when(F.col("priority") == "HIGH", 1).when(
        F.col("priority") == "MEDIUM", 2
    ).otherwise(3)
    ordered = kept.withColumn("_prio", rank)
    pos = F.row_number().over(Window.partitionBy("company_id", "persona_code").orderBy("_prio", "recommendation_id"))
    return ordered.select(
        pos.cast("int").alias("pos"), "recommendation_id", "priority", "title", "computed_date", "status"
    ).orderBy("pos")


def drilldown_page(
    linked: DataFrame, recommendation_id: str, page: int = 1, page_size: int = 50, search: str | None = None
) -> DataFrame:
    """One 1-based page of a recommendation's matched assets in rank order, optionally searched."""
    rows = linked.where(F.col("recommendation_id") == recommendation_id)
    if search is not None:
        rows = rows.where(F.col("serial_number").contains(search) | F.col("asset_name").contains(search))
    return rows.select(*DRILLDOWN_COLUMNS).orderBy("sort_rank").offset((page - 1) * page_size).limit(page_size)


def drilldown_csv_export(linked: DataFrame, recommendation_id: str, path: str) -> DataFrame:
    """Write one CSV (header and one line per matched asset, rank order) and return its rows."""
    rows = linked.where(F.col("recommendation_id") == recommendation_id).select(*DRILLDOWN_COLUMNS)
    write_single_csv(rows, path, ["sort_rank"])
    schema = "serial_number string, asset_name string, metric_value double, metric_col_name string, sort_rank int"
    return read_single_csv(linked.sparkSession, path, schema)


def llm_audit_log(replies: DataFrame, failures_only: bool = False, parsed: DataFrame | None = None) -> DataFrame:
    """One audit row per model call (company, persona, run date) from its latest attempt."""
    latest = parsed_replies(replies) if parsed is None else parsed
    parsed_ok = F.col("_items").isNotNull()
    failed_call = F.col("reply_text").isNull()
    error = (
        F.when(failed_call, F.substring(F.coalesce("error_message", F.lit("")), 1, MAX_ERROR_CHARS))
        .when(~parsed_ok, F.lit("reply is not a JSON array"))
    )
    out = latest.select(
        F.sha2(F.to_json(F.struct(*REPLY_KEY)), 256).alias("log_id"),
        *REPLY_KEY,
        "attempts",
        F.coalesce("reply_text", F.lit("")).alias("raw_llm_response"),
        parsed_ok.alias("parsed_successfully"),
        error.alias("error_message"),
        F.when(failed_call, F.lit(0)).otherwise(F.col("tokens_input")).cast("int").alias("tokens_input"),
        F.when(failed_call, F.lit(0)).otherwise(F.col("tokens_output")).cast("int").alias("tokens_output"),
        F.when(failed_call, F.lit(0)).otherwise(F.col("latency_ms")).cast("int").alias("latency_ms"),
        "model_version",
        # Replies that this library asked for come with their prompts.
        *(F.when(failed_call, "").otherwise(F.col(c)).alias(c) for c in ("system_prompt", "user_prompt") if c in latest.columns),
    )
    if failures_only:
        out = out.where(~F.col("parsed_successfully"))
    return out


def is_json_array(reply: str) -> bool:
    """Whether a model reply, without code fences, is one JSON array."""
    try:
        return isinstance(json.loads(re.sub(FENCE_PATTERN, "", reply).strip()), list)
    except ValueError:
        return False


def ask_model(
    spark: SparkSession,
    metrics: DataFrame,
    store: str,
    complete: Callable[[str, str], Completion | str] | None = None,
    attempts: int = 3,
    backoff_seconds: float = 4.0,
) -> DataFrame:
    """Replies to the prompts that ``metrics`` gives now, asking only for those without a usable one.

    Every call is stored in ``recommendation_replies`` under ``store`` before anything reads it. If the
    figures of a company have changed since an earlier run of the day, its prompts have too; then only
    replies to the new prompts are returned. A reply that is no JSON array is not usable and counts as a
    failed attempt. Without ``complete`` every call fails and is stored as such.
    """
    prompts = stored_rows(persona_prompts(metrics).join(metrics.select("company_id", F.col("computed_date").alias("run_date")), "company_id"))
    path = table_path(spark, "recommendation_replies", store)

    def no_model(system_prompt: str, user_prompt: str) -> str:
        raise RuntimeError("no completion function configured")

    todo = unanswered(prompts.drop("persona_avg_score", "persona_min_score"), read_stored(spark, path), REPLY_KEY)
    pause = backoff_seconds if complete else 0.0
    store_answers(todo, path, complete or no_model, attempts=attempts, backoff_seconds=pause, is_valid=is_json_array)
    return spark.read.parquet(path).join(prompts.select("prompt_hash", "run_date"), ["prompt_hash", "run_date"], "left_semi")


def recommendation_llm_run(
    spark: SparkSession,
    assets: DataFrame,
    store: str,
    complete: Callable[[str, str], Completion | str] | None = None,
    run_date=DEFAULT_RUN_DATE,
    attempts: int = 3,
    backoff_seconds: float = 4.0,
) -> DataFrame:
    """Ask the model about every company and persona of ``assets``; returns all stored calls (see ``ask_model``)."""
    metrics = company_metrics(risk_feature_snapshot(assets, run_date, keep_all_columns=True))
    return ask_model(spark, metrics, store, complete, attempts, backoff_seconds)


# ----------------------------------------------------------------------------------------
# The daily run.

# Stored tables: the date they are partitioned by, and the keys they are looked up by.
STORED_TABLES = {
    "risk_feature_snapshot": ("computed_date", ("company_id", "serial_number")),
    "recommendations": ("computed_date", ("company_id", "persona_code")),
    "recommendation_assets": ("snapshot_date", ("recommendation_id", "sort_rank")),
    "llm_audit_log": ("run_date", ("company_id", "persona_code")),
}


def run_asset_intelligence(
    spark: SparkSession,
    raw_assets: DataFrame,
    replies: DataFrame | None,
    store: str,
    run_date=DEFAULT_RUN_DATE,
    company_filter: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Daily run; returns ``(metric, value)`` rows of assets, companies, recommendations, drill-down rows.

    Writes under ``store``, partitioned by date: the risk snapshot, company metrics, one audit row per
    model call, recommendations and their matching assets. A rerun replaces all rows of that date, or
    with a filter all rows of that company and date, also those that it no longer yields. Older active
    recommendations of the run's companies expire. A dry run reads no replies and writes nothing.
    """
    assets = ingest_assets(raw_assets, company_filter)[0]
    if dry_run or replies is None:
        counts = assets.agg(F.count(F.lit(1)), F.count_distinct("company_id")).first()
        return _metrics(spark, *counts, 0, 0)
    snapshot = stored_rows(risk_feature_snapshot(assets, run_date, keep_all_columns=True))
    return _store_day(spark, snapshot, company_metrics(snapshot), replies, store, run_date, company_filter)


def _store_day(
    spark: SparkSession, snapshot: DataFrame, metrics: DataFrame, replies: DataFrame, store: str, run_date, company_filter: str | None
) -> DataFrame:
    """Store a day's snapshot and metrics, and what the replies to its prompts recommend."""
    day_replies = replies.where(F.col("run_date") == _date(run_date)).join(snapshot.select("company_id").distinct(), "company_id", "left_semi")
    parsed = stored_rows(parsed_replies(day_replies))
    recs = stored_rows(recommendation_validate(recommendation_responses(day_replies, parsed=spread(parsed))))
    linked = recommendation_assets(recs, snapshot, store_matches=True)
    for name, rows in (
        ("risk_feature_snapshot", snapshot),
        ("company_metrics", metrics),
        ("llm_audit_log", llm_audit_log(day_replies, parsed=parsed)),
        ("recommendations", recs),
        ("recommendation_assets", linked),
    ):
        day = "computed_date" if name == "company_metrics" else STORED_TABLES[name][0]
        scope = spark.range(1).select(_date(run_date).alias(day))
        if company_filter is not None:
            scope = scope.withColumn("company_id", F.lit(company_filter))
        replace_groups(rows, table_path(spark, name, store), scope, [day])

    expire_stored(spark, table_path(spark, "recommendations", store), run_date, company_filter)
    counts = snapshot.agg(F.count(F.lit(1)), F.count_distinct("company_id")).first()
    return _metrics(spark, *counts, recs.count(), linked.count())


def expire_stored(spark: SparkSession, path: str, run_date, company_filter: str | None = None) -> None:
    """Expire what is older than ``run_date`` or than the company's newest recommendations.

    So a day that is run late doesn't stay active beside newer ones. Only dates with rows to expire are rewritten.
    """
    stored = read_stored(spark, path)
    if stored is None:
        return
    newest = bounded_broadcast(stored.groupBy("company_id").agg(F.max("computed_date").alias("_newest")))
    until = F.greatest(_date(run_date), "_newest")
    stored = stored.join(newest, "company_id").withColumn("_expired", (F.col("status") == ACTIVE) & (F.col("computed_date") < until))
    older = stored.where("_expired")
    if company_filter is not None:
        older = older.where(F.col("company_id") == company_filter)
    dates = cut_lineage(older.select("computed_date").distinct())
    expired = F.col("_expired") if company_filter is None else F.col("_expired") & (F.col("company_id") == company_filter)
    changed = stored.join(F.broadcast(dates), "computed_date", "left_semi")
    changed = changed.withColumn("status", F.when(expired, EXPIRED).otherwise(F.col("status"))).drop("_newest", "_expired")
    replace_partitions(cut_lineage(changed), path, ["computed_date"])


def run_with_model(
    spark: SparkSession,
    raw_assets: DataFrame,
    store: str,
    complete: Callable[[str, str], Completion | str],
    run_date=DEFAULT_RUN_DATE,
    company_filter: str | None = None,
    backoff_seconds: float = 4.0,
    dry_run: bool = False,
) -> DataFrame:
    """The daily run with its model calls: from assets to stored recommendations in one go.

    Asks for every prompt that has no usable reply yet, then stores what the day's replies
    recommend. Returns the counts of ``run_asset_intelligence``. A dry run calls no model and writes
    nothing.
    """
    if dry_run:
        return run_asset_intelligence(spark, raw_assets, None, store, run_date, company_filter, dry_run=True)
    assets = ingest_assets(raw_assets, company_filter)[0]
    snapshot = stored_rows(risk_feature_snapshot(assets, run_date, keep_all_columns=True))
    metrics = cut_lineage(company_metrics(snapshot))
    replies = ask_model(spark, metrics, store, complete, backoff_seconds=backoff_seconds)
    return _store_day(spark, snapshot, metrics, replies, store, run_date, company_filter)


def _metrics(spark: SparkSession, assets: int, companies: int, recs: int, drill: int) -> DataFrame:
    rows = [("assets_processed", assets), ("companies", companies), ("recommendations", recs), ("drilldown_rows", drill)]
    return spark.createDataFrame(rows, "metric string, value bigint")


def clustered_rewrite(spark: SparkSession, store: str) -> DataFrame:
    """Rewrite each stored output table clustered on its lookup keys; rows do not change."""
    out = []
    for name, (day, keys) in STORED_TABLES.items():
        path = table_path(spark, name, store)
        if read_stored(spark, path) is None:
            continue
        before, after = rewrite_clustered(spark, path, keys, [day])
        out.append((name, before, after))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint")


# The stored tables that services look rows up in, and the keys they do it by.
LOOKUP_KEYS = {
    "risk_features": ("company_id",),
    "recommendations": ("company_id", "persona_code"),
    "recommendation_assets": ("recommendation_id",),
}
LOOKUP_FILES = 64


def lookup_layout_report(spark: SparkSession, tables: dict[str, DataFrame], store: str, files: int = LOOKUP_FILES) -> DataFrame:
    """Store each of ``tables`` laid out for all its lookup keys, and report how many files a lookup reads."""
    report = []
    for name, keys in LOOKUP_KEYS.items():
        path = table_path(spark, name, store)
        write_for_lookups(tables[name], path, keys, files)
        stored = spark.read.parquet(path)
        report += [files_read(stored, key).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*") for key in keys]
    return reduce(DataFrame.unionByName, report)


def feature_snapshot_upsert(spark: SparkSession, assets: DataFrame, path: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Store ``run_date``'s risk snapshot in a date-partitioned table, replacing that date only."""
    replace_partitions(risk_feature_snapshot(assets, run_date), path, ["computed_date"])
    return spark.read.parquet(path).where(F.col("computed_date") == _date(run_date))


# ----------------------------------------------------------------------------------------
# Jobs over the raw tables.


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recommendation_replies")


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return ingest_assets(read_table(spark, root, "assets"))[0]


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_validate(recommendation_responses(_replies(spark, root)))


def _linked(spark: SparkSession, root: str, recs: DataFrame | None = None) -> DataFrame:
    recs = stored_rows(_validated(spark, root)) if recs is None else recs
    snapshot = stored_rows(risk_feature_snapshot(_assets(spark, root), keep_all_columns=True).drop("computed_date"))
    return recommendation_assets(recs, snapshot)


def _busiest_links(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """The ranked assets of the recommendation that matches the most (ties by id), and its id.

    All recommendations are matched to be counted, but only that one is ranked and stored.
    """
    recs = stored_rows(_validated(spark, root))
    snapshot = stored_rows(risk_feature_snapshot(_assets(spark, root), keep_all_columns=True).drop("computed_date"))
    matched = matching_assets(recs, snapshot).groupBy("recommendation_id").count()
    row = matched.orderBy(F.desc("count"), "recommendation_id").first()
    busiest = row["recommendation_id"] if row else ""
    return recommendation_assets(recs.where(F.col("recommendation_id") == busiest), snapshot), busiest


def query_recommendation_responses(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_responses(_replies(spark, root))


def query_recommendation_validate(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root)


def query_asset_rule_filter(spark: SparkSession, root: str) -> DataFrame:
    first = _validated(spark, root).where(F.size(parse_filters(F.col("filter_definition"))) > 0).orderBy(
        "company_id", "persona_code", "computed_date", "item_pos"
    ).first()
    snapshot = risk_feature_snapshot(_assets(spark, root))
    if first is None:
        return asset_rule_filter(snapshot, "", "{}")
    return asset_rule_filter(snapshot, first["company_id"], first["filter_definition"])


def query_recommendation_assets(spark: SparkSession, root: str) -> DataFrame:
    return _linked(spark, root)


def query_recommendation_asset_counts(spark: SparkSession, root: str) -> DataFrame:
    recs = stored_rows(_validated(spark, root))
    return recommendation_asset_counts(recs, _linked(spark, root, recs))


def query_recommendation_progress(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_progress(stored_rows(_validated(spark, root)), _assets(spark, root))


def query_expire_recommendations(spark: SparkSession, root: str) -> DataFrame:
    stored = _validated(spark, root)
    return expire_recommendations(stored, DEFAULT_RUN_DATE).select("recommendation_id", "company_id", "computed_date", "status")


def query_latest_recommendations(spark: SparkSession, root: str) -> DataFrame:
    stored = cut_lineage(_validated(spark, root))
    latest_day = stored.agg(F.max("computed_date")).first()[0]
    expired = expire_recommendations(stored, latest_day or DEFAULT_RUN_DATE)
    first = expired.where(F.col("status") == ACTIVE).orderBy("company_id", "persona_code").first()
    if first is None:
        return latest_recommendations(expired, "", "")
    return latest_recommendations(expired, first["company_id"], first["persona_code"])


def query_drilldown_page(spark: SparkSession, root: str) -> DataFrame:
    return drilldown_page(*_busiest_links(spark, root))


def query_drilldown_csv_export(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(run_store(spark, "drilldown-csv"), "drilldown.csv")
    return drilldown_csv_export(*_busiest_links(spark, root), path)


def model_call_report(replies: DataFrame) -> DataFrame:
    """Cost and reliability of the model per run date and persona; every stored row is one call.

    A prompt is unanswered if its latest attempt gave no usable reply.
    """
    by = ["run_date", "persona_code"]
    calls = replies.groupBy(*by).agg(
        F.count_distinct("company_id").alias("prompts"),
        F.count("*").alias("calls"),
        F.count_if(F.col("reply_text").isNull()).alias("failed_calls"),
        F.sum("tokens_input").alias("tokens_input"),
        F.sum("tokens_output").alias("tokens_output"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency_ms)").cast("int").alias("p95_latency_ms"),
    )
    unusable = parsed_replies(replies).groupBy(*by).agg(F.count_if(F.col("_items").isNull()).alias("unanswered_prompts"))
    return calls.join(unusable, by).select(
        *by, "prompts", "calls", "failed_calls", "unanswered_prompts", "tokens_input", "tokens_output", "p95_latency_ms"
    )


def query_model_call_report(spark: SparkSession, root: str) -> DataFrame:
    return model_call_report(_replies(spark, root))


def query_llm_audit_log(spark: SparkSession, root: str) -> DataFrame:
    return llm_audit_log(_replies(spark, root))


def query_asset_intelligence_run(spark: SparkSession, root: str) -> DataFrame:
    return run_asset_intelligence(
        spark, read_table(spark, root, "assets"), _replies(spark, root), run_store(spark, "intelligence")
    )


def query_run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return query_asset_intelligence_run(spark, root)


def query_feature_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    path = table_path(spark, "risk_feature_snapshot", run_store(spark, "snapshot"))
    stored = feature_snapshot_upsert(spark, _assets(spark, root), path)
    return stored.select("company_id", "serial_number", "computed_date", "eol_risk_band", "energy_percentile_rank")


def query_clustered_rewrite(spark: SparkSession, root: str) -> DataFrame:
    store = run_store(spark, "clustered-rewrite")
    run_asset_intelligence(spark, read_table(spark, root, "assets"), _replies(spark, root), store)
    return clustered_rewrite(spark, store)


def query_lookup_layout_report(spark: SparkSession, root: str) -> DataFrame:
    recs = stored_rows(_validated(spark, root))
    snapshot = stored_rows(risk_feature_snapshot(_assets(spark, root), keep_all_columns=True))
    linked = recommendation_assets(recs, snapshot.drop("computed_date"), store_matches=True)
    tables = {"risk_features": snapshot, "recommendations": recs, "recommendation_assets": linked}
    return lookup_layout_report(spark, tables, run_store(spark, "lookup-layout"))


def query_recommendation_llm_run(spark: SparkSession, root: str) -> DataFrame:
    return recommendation_llm_run(spark, _assets(spark, root), run_store(spark, "recommendation-llm"))


# Reference SQL (DuckDB, views named after the input tables).

MODEL_CALL_REPORT_SQL = r"""
WITH calls AS (
  SELECT run_date, persona_code, count(DISTINCT company_id) AS prompts, count(*) AS calls,
    count(*) - count(reply_text) AS failed_calls, sum(tokens_input)::BIGINT AS tokens_input,
    sum(tokens_output)::BIGINT AS tokens_output, quantile_disc(latency_ms, 0.95) AS p95_latency_ms
  FROM recommendation_replies GROUP BY ALL),
latest AS (
  SELECT run_date, persona_code, company_id,
    trim(regexp_replace(coalesce(arg_max({'t': reply_text}, attempt).t, ''), '```[A-Za-z0-9_+\-]*', '', 'g'), E' \n\t\r') AS reply
  FROM recommendation_replies GROUP BY ALL),
unusable AS (
  SELECT run_date, persona_code,
    count(*) FILTER (WHERE NOT coalesce(json_valid(reply) AND reply LIKE '[%', false)) AS unanswered_prompts
  FROM latest GROUP BY ALL)
SELECT run_date, persona_code, prompts, calls, failed_calls, unanswered_prompts, tokens_input, tokens_output, p95_latency_ms
FROM calls JOIN unusable USING (run_date, persona_code)"""
