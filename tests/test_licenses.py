import json
import re

import pandas as pd
from pyspark.sql import functions as F
import pytest

from assetlens.plans import classification, transfers
from assetlens.operators.allocation import allocate_pool
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL_CHECKED = {
    classification: [
        "unclassified_licenses",
        "license_keyword_classify",
        "license_classification_run",
        "promote_reviews",
        "enrich_inventory_tiers",
        "license_name_reconcile",
    ],
    transfers: ["inventory_validate", "license_tier_catalog", "license_balance"],
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "module,name", [(m, n) for m, names in SQL_CHECKED.items() for n in names]
)
def test_matches_reference_sql(spark, module, name, scale):
    root = data_dir(scale)
    assert_same(getattr(module, f"query_{name}")(spark, root), getattr(module, f"{name.upper()}_SQL"), root)


def test_keyword_rules(spark):
    names = spark.createDataFrame(
        [
            ("C9600 Network Advantage",),
            ("Routing Network Essentials: Tier 2",),
            ("sd-wan premier",),
            ("APAC Base",),
            ("Wireless Controller",),
            ("Database Pack",),
            ("ASA Premier Advantage",),
        ],
        "license_name string",
    )
    got = {r.license_name: r for r in classification.license_keyword_classify(names).collect()}
    assert (got["C9600 Network Advantage"].license_family, got["C9600 Network Advantage"].tier_level) == ("CATALYST", 2)
    assert got["C9600 Network Advantage"].confidence == 0.9
    assert (got["Routing Network Essentials: Tier 2"].license_family, got["Routing Network Essentials: Tier 2"].tier_level) == ("ROUTING", 1)
    assert got["Routing Network Essentials: Tier 2"].confidence == 0.9
    assert (got["sd-wan premier"].license_family, got["sd-wan premier"].tier_name) == ("ROUTING", "Premier")
    assert got["APAC Base"].license_family == "OTHER" and got["APAC Base"].tier_level == 1
    assert got["Wireless Controller"].license_family == "WIRELESS" and got["Wireless Controller"].tier_name == "Unknown"
    assert got["Database Pack"].confidence == 0.0 and got["Database Pack"].tier_level == 0
    assert got["ASA Premier Advantage"].tier_level == 3


def test_name_batches_cover_every_name_once(spark):
    names = spark.range(0, 1234).selectExpr("concat('name-', id) AS license_name")
    batches = classification.license_name_batches(names, batch_size=50, names_per_shard=300).toPandas()
    assert len(batches) == 1234 and batches["license_name"].is_unique
    sizes = batches.groupby("batch_id").size()
    assert sizes.max() <= 50
    for batch_id, group in batches.groupby("batch_id"):
        assert sorted(json.loads(group["names_json"].iloc[0])) == sorted(group["license_name"])


def _python_responses(pdf: pd.DataFrame) -> dict:
    """Straightforward reading of the classifier replies, one reply at a time."""
    out = {}
    latest = pdf.sort_values("attempt").groupby("batch_id").tail(1)
    for rec in latest.itertuples(index=False):
        requested = list(dict.fromkeys(n for n in rec.requested_names if n is not None))
        items = None
        if rec.reply_text is not None:
            text = re.sub(r"```[A-Za-z0-9_+\-]*", "", rec.reply_text).strip()
            try:
                root = json.loads(text)
            except ValueError:
                root = None
            if isinstance(root, list):
                items = root
            elif isinstance(root, dict):
                items = next((v for v in root.values() if isinstance(v, list)), None)
        if items is None:
            for n in requested:
                out[(rec.batch_id, n)] = ("OTHER", 0, "Unknown", 0.0, "FAILED")
            continue
        first = {}
        for item in items:
            if isinstance(item, dict) and item.get("license_name") in requested and item["license_name"] not in first:
                first[item["license_name"]] = item
        for n in requested:
            if n not in first:
                out[(rec.batch_id, n)] = ("OTHER", 0, "Unknown", 0.0, "OMITTED")
                continue
            item = first[n]

            def num(v, default):
                try:
                    return float(v) if v is not None and not isinstance(v, bool) else default
                except (TypeError, ValueError):
                    return default

            family = item.get("license_family")
            tier_name = item.get("tier_name")
            out[(rec.batch_id, n)] = (
                family if isinstance(family, str) else "OTHER",
                int(num(item.get("tier_level"), 0)),
                tier_name if isinstance(tier_name, str) else "Unknown",
                num(item.get("confidence"), 0.5),
                "OK",
            )
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_responses_match_python(spark, scale):
    root = data_dir(scale)
    replies = pd.read_parquet(f"{root}/classifier_replies.parquet")
    expected = _python_responses(replies)
    got = classification.query_classification_responses(spark, root).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        assert (r.license_family, r.tier_level, r.tier_name, r.confidence, r.status) == expected[(r.batch_id, r.license_name)]


def test_reply_shapes(spark):
    # Made-up classifier replies covering fences, wrappers, truncation and stray items.
    rows = [
        ("b1", ["A", "B", "C"], 1, '```json\n[{"license_name": "A", "tier_level": "2"}, {"license_name": "X"}, "junk"]\n```'),
        ("b2", ["A"], 1, '{"note": "x", "results": [{"license_name": "A", "license_family": "ISE", "confidence": 0.8}]}'),
        ("b3", ["A"], 1, '[{"license_name": "A"'),
        ("b4", ["A"], 1, None),
        ("b4", ["A"], 2, '[{"license_name": "A", "confidence": 0.75}, {"license_name": "A", "confidence": 0.1}]'),
        ("b5", ["A"], 1, '"just text"'),
    ]
    replies = spark.createDataFrame(rows, "batch_id string, requested_names array<string>, attempt int, reply_text string")
    got = {(r.batch_id, r.license_name): r for r in classification.classification_responses(replies).collect()}
    assert got[("b1", "A")].tier_level == 2 and got[("b1", "A")].confidence == 0.5 and got[("b1", "A")].status == "OK"
    assert got[("b1", "B")].status == "OMITTED" and got[("b1", "B")].confidence == 0.0
    assert ("b1", "X") not in got
    assert got[("b2", "A")].license_family == "ISE" and got[("b2", "A")].confidence == 0.8
    assert got[("b3", "A")].status == "FAILED"
    assert got[("b4", "A")].confidence == 0.75
    assert got[("b5", "A")].status == "FAILED"
    routed = {r.license_name: r for r in classification.confidence_routing(
        spark.createDataFrame([("A", "ISE", 1, 0.70), ("B", "ISE", 1, 0.6999)], "license_name string, license_family string, tier_level int, confidence double"),
        "b9",
    ).collect()}
    assert routed["A"].destination == "CONFIG" and routed["A"].classified_by == "llm-batch:b9"
    assert routed["B"].destination == "REVIEW" and routed["B"].review_status == "PENDING"


def test_classification_rerun_routes_nothing(spark, fresh_store):
    root = data_dir("sf0.01")
    args = (
        classification._inventory(spark, root),
        classification._config(spark, root),
        classification._review(spark, root),
        classification._overrides(spark, root),
        fresh_store,
    )
    first = classification.run_license_classification(spark, *args, batch_id="b1").count()
    assert first > 0
    assert classification.run_license_classification(spark, *args, batch_id="b2").count() == 0
    inventory = spark.read.parquet(f"{fresh_store}/tables/license_inventory")
    assert inventory.count() == classification._inventory(spark, root).count()
    config = spark.read.parquet(f"{fresh_store}/tables/tier_config")
    unknown = inventory.where("license_family = 'UNKNOWN'").select("license_name").distinct()
    assert unknown.join(config, "license_name", "left_semi").count() == 0
    assert inventory.join(config, "license_name", "left_anti").select("license_name").distinct().count() == unknown.count()


def brute_force_transfers(rows: pd.DataFrame) -> list[tuple]:
    """The allocation rule applied literally: re-sort every eligible source before each move."""
    moves = []
    for family in sorted(rows["license_family"].unique()):
        fam = rows[rows["license_family"] == family]
        surplus = {(a, n): s for a, n, s in fam[["account_id", "license_name", "surplus"]].itertuples(index=False)}
        tier = {(a, n): t for a, n, t in fam[["account_id", "license_name", "tier_level"]].itertuples(index=False)}
        needs = fam[fam["deficit"] > 0].sort_values(["tier_level", "account_id", "license_name"])
        for a, n, t, d in needs[["account_id", "license_name", "tier_level", "deficit"]].itertuples(index=False):
            remaining = d
            while remaining > 0:
                eligible = [k for k, s in surplus.items() if s > 0 and k[0] != a and tier[k] >= t]
                if not eligible:
                    break
                src = min(eligible, key=lambda k: (tier[k] != t, -surplus[k], k[0], k[1]))
                q = min(remaining, surplus[src])
                surplus[src] -= q
                remaining -= q
                moves.append((src[0], a, src[1], n, q, src[1] != n))
    return [(i + 1, *m) for i, m in enumerate(moves)]


def _balances_pdf(spark, root):
    prepared = transfers._prepared(spark, root)
    return transfers._balances(prepared).toPandas()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transfers_match_brute_force(spark, scale):
    root = data_dir(scale)
    expected = brute_force_transfers(_balances_pdf(spark, root))
    got = transfers.query_license_transfers(spark, root).orderBy("move_seq").collect()
    assert [tuple(r) for r in got] == expected


def test_transfer_rules_by_hand():
    rows = pd.DataFrame(
        [
            ("A1", "T1-a", 1, 0, 10),
            ("A1", "T2-a", 2, 50, 0),  # own account: never a source for A1
            ("A2", "T1-b", 1, 3, 0),  # same tier first
            ("A3", "T2-b", 2, 4, 0),
            ("A4", "T3-a", 3, 9, 0),  # higher tiers form one group: larger surplus first
            ("A5", "T2-c", 2, 0, 6),
            ("A6", "T1-c", 1, 1, 0),
        ],
        columns=["account_id", "license_name", "tier_level", "surplus", "deficit"],
    )
    got = [tuple(m[2:]) for m in allocate_pool(rows, "F").itertuples(index=False, name=None)]
    assert got == [
        ("A2", "A1", "T1-b", "T1-a", 3, True),
        ("A6", "A1", "T1-c", "T1-a", 1, True),
        ("A4", "A1", "T3-a", "T1-a", 6, True),
        ("A1", "A5", "T2-a", "T2-c", 6, True),
    ]


def test_writeback_and_unmet_are_consistent(spark):
    root = data_dir("sf0.01")
    prepared = transfers._prepared(spark, root).cache()
    moves = transfers.license_transfers(prepared).cache()
    back = transfers.inventory_writeback(prepared, moves).toPandas()
    before = prepared.toPandas()
    merged = before.merge(back, on=["account_id", "license_name"], suffixes=("_old", "_new"))
    assert len(merged) == len(before) == len(back)
    fam = merged.groupby("license_family")
    assert (fam["transfer_qty_new"].sum() == fam["transfer_qty_old"].sum()).all()
    unchanged = (merged.transfer_qty_new == merged.transfer_qty_old) & (merged.substituted_qty_new == merged.substituted_qty_old)
    assert (merged.loc[unchanged, "updated_at_new"] == merged.loc[unchanged, "updated_at_old"]).all()
    unmet = transfers.unmet_deficits(prepared, moves).toPandas()
    assert (unmet.still_needed > 0).all() and (unmet.received <= unmet.opening_deficit).all()


def test_transfer_run_skips_logged_batch(spark, fresh_store):
    root = data_dir("sf0.01")
    inventory, config = transfers._inventory(spark, root), transfers._config(spark, root)
    first = transfers.run_license_transfer(spark, inventory, config, fresh_store, batch_id="t1").count()
    assert first > 0
    assert transfers.run_license_transfer(spark, inventory, config, fresh_store, batch_id="t1").count() == 0
    log = spark.read.parquet(f"{fresh_store}/tables/transfer_log")
    assert log.count() == first
    assert log.select("transferred_at").distinct().count() == 1


def test_model_classification_path(spark, fresh_store):
    calls = spark.sparkContext.accumulator(0)

    def complete(system_prompt, user_prompt):
        # A made-up classifier for the test: a fenced JSON array that skips each batch's first name.
        calls.add(1)
        names = json.loads(user_prompt[user_prompt.index("["):])
        items = [
            {"license_name": n, "license_family": "DNA", "tier_level": "2", "tier_name": "Advantage", "confidence": 0.8}
            for n in names[1:]
        ]
        return "```json\n" + json.dumps(items) + "\n```"

    names = spark.createDataFrame([(f"DNA Advantage {i}",) for i in range(120)], "license_name string")
    got = classification.classify_with_model(spark, names, complete, fresh_store).toPandas()
    assert len(got) == 120 and got["batch_id"].nunique() == 3
    assert (got["status"] == "OMITTED").sum() == 3 and (got["status"] == "OK").sum() == 117
    ok = got[got["status"] == "OK"]
    assert (ok["tier_level"] == 2).all() and (ok["confidence"] == 0.8).all()
    first_calls = calls.value
    again = classification.classify_with_model(spark, names, complete, fresh_store)
    assert again.count() == 120 and calls.value == first_calls


def test_model_failures_route_to_review(spark, fresh_store):
    def complete(system_prompt, user_prompt):
        # A made-up model for the test that never returns JSON.
        return "I cannot classify these."

    names = spark.createDataFrame([("ISE Base",), ("Odd Name",)], "license_name string")
    got = classification.classify_with_model(spark, names, complete, fresh_store, attempts=2).collect()
    assert {r.status for r in got} == {"FAILED"} and all(r.confidence == 0.0 for r in got)
    routed = classification.confidence_routing(
        spark.createDataFrame(got).drop("batch_id", "status"), "m1"
    ).collect()
    assert all(r.destination == "REVIEW" for r in routed)


def test_pools_never_trade_across(spark):
    root = data_dir("sf0.01")
    prepared = transfers._prepared(spark, root).withColumn(
        "region", F.when(F.substring("account_id", -1, 1).isin("0", "1", "2", "3", "4"), "east").otherwise("west")
    ).cache()
    moves = transfers.license_transfers(prepared, pool_cols=("region",)).toPandas()
    regions = {r.account_id: r.region for r in prepared.select("account_id", "region").distinct().collect()}
    assert len(moves) > 0
    assert all(regions[a] == regions[b] for a, b in zip(moves.from_account_id, moves.to_account_id))
    assert list(moves.sort_values("move_seq").move_seq) == list(range(1, len(moves) + 1))
    balances = transfers._balances(prepared, ("region",)).toPandas()
    expected = []
    for region in sorted(balances.region.unique()):
        expected.extend(m[1:] for m in brute_force_transfers(balances[balances.region == region]))
    got = sorted(tuple(r[1:]) for r in moves.sort_values("move_seq").itertuples(index=False))
    assert got == sorted(expected)


@pytest.mark.parametrize("pool_col", ["tenant_id", "region"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pooled_transfers_match_brute_force(spark, scale, pool_col):
    root = data_dir(scale)
    prepared = transfers._prepared(spark, root).cache()
    accounts = spark.read.parquet(f"{root}/license_accounts.parquet")
    moves = transfers.transfer_allocation_by_pool(prepared, accounts, pool_col).collect()
    pool_of = dict(accounts.select("account_id", pool_col).collect())
    balances = transfers._balances(prepared).toPandas()
    balances["pool"] = balances["account_id"].map(pool_of)
    expected = []
    for pool, rows in balances.dropna(subset=["pool"]).groupby("pool"):
        for family, own in rows.groupby("license_family"):
            expected += [(family, pool, *m) for m in brute_force_transfers(own)]
    assert sorted(tuple(r) for r in moves) == sorted(expected) and moves


def test_one_pool_moves_like_no_pools(spark):
    prepared = transfers._prepared(spark, data_dir("sf0.01")).cache()
    accounts = prepared.select("account_id").distinct().withColumn("region", F.lit("all"))
    pooled = transfers.transfer_allocation_by_pool(prepared, accounts, "region").orderBy("license_family", "move_seq").collect()
    assert [tuple(r)[3:] for r in pooled] == [tuple(r)[1:] for r in transfers.license_transfers(prepared).orderBy("move_seq").collect()]


def test_names_that_agree_match_alike(spark):
    names = ["DNA  Advantage", " dna advantage\u3000", "DNA\u00a0Advantage", "DNA Advantage", "DNAAdvantage", "Über\tPack", None]
    config = [("dna ADVANTAGE", "B", 2), ("DNA Advantage", "A", 1), ("ÜBER pack", "C", 3)]
    config = spark.createDataFrame(config, "license_name string, license_family string, tier_level int")
    found = classification.license_name_reconcile(spark.createDataFrame([(n,) for n in names], "license_name string"), config)
    kinds = {r.license_name: (r.match_kind, r.config_name, r.tier_level) for r in found.collect()}
    spelled = ("SPELLING", "DNA Advantage", 1)
    assert kinds == dict(zip(names, [spelled, spelled, spelled, ("EXACT", "DNA Advantage", 1), ("NONE", None, None), ("SPELLING", "ÜBER pack", 3), ("NONE", None, None)]))


def test_config_takes_the_latest_reply(spark, fresh_store):
    # Made-up routing rows: three replies classify A, the newest ones at the same time.
    rows = [("A", "DNA", 1, 0.9, "b1", 1), ("A", "ISE", 2, 0.7, "b3", 2), ("A", "OTHER", 3, 0.8, "b2", 2), ("A", "ISE", 0, 0.1, "b9", 9)]
    rows = spark.createDataFrame(rows, "license_name string, license_family string, tier_level int, confidence double, batch_id string, received_at long")
    config, review = f"{fresh_store}/config", f"{fresh_store}/review"
    classification.write_routed(classification.confidence_routing(rows, "run"), config, review, "2026-06-30 00:00:00")
    assert [(r.license_family, r.classified_by, r.is_active) for r in spark.read.parquet(config).collect()] == [("ISE", "llm-batch:run", True)]
    assert [r.suggested_family for r in spark.read.parquet(review).collect()] == ["ISE"]
