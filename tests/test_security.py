"""Security jobs against the SQL statements of their results, plus hand-computed cases and storage behaviour."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellframe.operators import ingest
from cellframe.operators import security as sec
from cellframe.plans import security as S
from compare import assert_same, duck

NAMES = [
    "flow_vulnerability_enrichment", "scan_vulnerability_enrichment", "best_advisory_per_fingerprint",
    "advisories_by_product", "vulnerable_flow_summary", "flow_findings", "scan_findings", "traffic_baseline",
    "abnormal_traffic_report", "distinct_flows", "log_slice_preview", "firewall_log_ingest",
    "firewall_block_summary", "dpi_file_ingest", "device_feed_load", "ike_failure_ingest", "ssl_vpn_ingest",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf, name):
    assert_same(getattr(S, name)(spark, sf), duck(sf), getattr(S, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(S, name)(spark, odd), duck(odd), getattr(S, name.upper() + "_SQL"))


ADV_SCHEMA = (
    "number string, title string, serverity string, product array<string>, isevent string, submittime string, "
    "opentime string, discoverername string, formalway string, description string, patchname string, "
    "patchdescription string"
)


def _adv(spark, rows):
    return spark.createDataFrame([(n, "t", "high", p, "0", None, None, None, None, None, None, None) for n, p in rows],
                                 ADV_SCHEMA)


def test_repeated_tokens_count(spark):
    adv = _adv(spark, [("ADV-1", ["Acme Router 1.2", "Acme Switch 3"]), ("ADV-2", ["Router"])])
    fps = spark.createDataFrame([("AcmeRouter1.2",)], "fp string")
    best = sec.best_advisory(fps, sec.advisory_tokens(sec.advisory_catalogue(adv))).collect()
    assert [tuple(r) for r in best] == [("AcmeRouter1.2", "ADV-1", 4, 5)]


def test_short_tokens_and_ties(spark):
    # Tokens of one and two characters match through the gram join; a tie goes to the lowest number.
    adv = _adv(spark, [("B", ["x 9"]), ("A", ["x  9 "]), ("C", ["zz"])])
    fps = spark.createDataFrame([("ax9",), ("zz",), ("q",)], "fp string")
    best = {r["fp"]: (r["number"], r["score"]) for r in sec.best_advisory(fps, sec.advisory_tokens(sec.advisory_catalogue(adv))).collect()}
    assert best == {"ax9": ("A", 2), "zz": ("C", 1)}


def test_no_cartesian_product_in_matching(spark, sf):
    plan = S.flow_vulnerability_enrichment(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_traffic_band(spark):
    rows = [("20240130", f"2024-01-30 08:00:0{i}", str(t), "0") for i, t in enumerate((10, 30))]
    rows += [("20240130", "2024-01-30 08:30:00", "15", "0"), ("20240130", "2024-01-30 08:30:00", "35", "0")]
    flows = spark.createDataFrame(rows, "day string, starttime string, utraffic string, dtraffic string")
    base = flows.where(F.col("starttime") < "2024-01-30 08:30")
    stats = sec.traffic_baseline(base, "2024-01-30").collect()[0]
    assert stats["upper"] == 20.0
    wide = sec.traffic_baseline(base, "2024-01-30", band="mean_sigma").collect()[0]
    assert (wide["lower"], wide["upper"]) == (10.0, 30.0)


def test_firewall_line(spark):
    line = ("Jan 30 08:15:00 fw1 filterlog: 5,,,100,em0,match,block,in,4,0x0,,64,4242,0,DF,6,tcp,60,"
            "192.0.2.10,198.51.100.7,40000,443,0,S,777")
    lines = spark.createDataFrame([("p", 1, dt.datetime(2024, 1, 30, 8), line), ("p", 2, dt.datetime(2024, 1, 30, 8), "x filterlog: 1,2")],
                                  "path string, line_no bigint, received_at timestamp, line string")
    parsed = ingest.parse_firewall(lines)
    r = parsed.rows.collect()[0]
    assert (r["timestamp"], r["srcip"], r["srcport"], r["dstip"], r["dstport"], r["tcpflags"], r["seq"]) == (
        "Jan 30 08:15:00", "192.0.2.10", "40000", "198.51.100.7", "443", "S", "777")
    assert parsed.rejects.count() == 1


def test_enrichment_overwrites_only_present_slices(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "flows")
    old = spark.createDataFrame([("keep", "20200101", "0000"), ("gone", "20240130", "1200")], "taskid string, day string, minute string")
    old.write.partitionBy("day", "minute").parquet(out)
    enriched = S.flow_vulnerability_enrichment(spark, sf, output=out)
    back = spark.read.parquet(out)
    assert back.where("taskid = 'keep'").count() == 1
    present = enriched.select("day", "minute").distinct().count()
    assert back.where("day <> '20200101'").select("day", "minute").distinct().count() == present
    assert back.where("taskid = 'gone'").count() == 0 or ("20240130", "1200") not in {tuple(r) for r in enriched.select("day", "minute").distinct().collect()}


def test_report_overwrite_clears_day(spark, sf, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    S.abnormal_traffic_report(spark, sf, output=out)
    assert spark.read.parquet(out).where("day = '20240130'").count() > 0
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    spark.createDataFrame([], spark.read.parquet(os.path.join(sf, "dpi_flows.parquet")).schema).write.parquet(os.path.join(empty, "dpi_flows.parquet"))
    S.abnormal_traffic_report(spark, empty, output=out)
    assert spark.read.parquet(out).where("day = '20240130'").count() == 0


def test_ike_blocks_hand_case(spark):
    # Made-up negotiation-failure log: two files, dash separators of any length, a repeated label, a value with
    # colons, an empty value and a block without any label line.
    lines = [
        ("a.log", 1, "time:Jan 9 08:15:00:120 2024"),
        ("a.log", 2, "Reason: Failed to match proposal: 14."),
        ("a.log", 3, "Reason: second value is ignored"),
        ("a.log", 4, "Local ID:"),
        ("a.log", 5, "--------"),
        ("a.log", 6, "free text without a colon"),
        ("a.log", 7, "---"),
        ("a.log", 8, "Remote port: 500"),
        ("b.log", 1, "Remote IP: 203.0.113.9"),
    ]
    df = spark.createDataFrame([(p, n, dt.datetime(2024, 1, 9), x) for p, n, x in lines],
                               "path string, line_no bigint, received_at timestamp, line string")
    rows = ingest.parse_ike_blocks(df).collect()
    assert len(rows) == 3
    first = [r for r in rows if r["reason"] is not None][0]
    assert first["reason"] == "Failed to match proposal: 14." and first["local_id"] == ""
    assert first["time"] == dt.datetime(2024, 1, 9, 8, 15, 0, 120000) and first["pt_d"] == "20240109"
    assert sorted(r["remote_port"] or "" for r in rows) == ["", "", "500"]
    assert sorted(r["remote_ip"] or "" for r in rows) == ["", "", "203.0.113.9"]


def test_ssl_vpn_hand_case(spark):
    # Made-up gateway debug lines.
    lines = [
        "GW08:15:00[DB,main.c:1] sem id = 7",
        "GW08:15:01[TUN] Visit Ip Source -> ip 192.0.2.9 port 8443 !",
        "GW08:15:02[WEB] cookie=language=en_US; EA_port=5000; LoginMode=1; remoteAppCount=1; AppCount=3;",
        "GW08:15:03[WEB] cookie=remoteAppCount=4;",
        "GW08:15:04[WEB] worker restarted",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = ingest.parse_ssl_vpn(df).collect()
    assert len(rows) == 4
    by_time = {r["time"]: r for r in rows}
    assert by_time["08:15:00"]["sem_id"] == "7"
    assert (by_time["08:15:01"]["ip_source"], by_time["08:15:01"]["port"]) == ("192.0.2.9", "8443")
    c = by_time["08:15:02"]
    assert (c["language"], c["ea_port"], c["login_mode"], c["app_count"], c["remote_app_count"]) == (
        "en_US", "5000", "1", "3", "1")
    assert by_time["08:15:03"]["app_count"] is None and by_time["08:15:03"]["remote_app_count"] == "4"


def test_advisories_with_one_token_list_all_count(spark):
    adv = _adv(spark, [("ADV-2", ["Acme Router"]), ("ADV-1", ["Router Acme"]), ("ADV-3", ["Switch"])])
    fps = spark.createDataFrame([("AcmeRouter",), ("Other",), ("",)], "fp string")
    best = sec.best_advisory(fps, sec.advisory_tokens(sec.advisory_catalogue(adv))).collect()
    assert [tuple(r) for r in best] == [("AcmeRouter", "ADV-1", 2, 4)]


def test_lookups_push_the_task_into_every_scan_of_the_records(spark, sf):
    for found, task in [(S.flow_findings(spark, sf), S.FLOW_TASK), (S.scan_findings(spark, sf), S.SCAN_TASK)]:
        plan = found._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "taskid" in line.split("PushedFilters")[0]]
        records = [line for line in plan.splitlines() if "FileScan" in line and "advisories" not in line]
        assert scans and all(f"EqualTo(taskid,{task})" in line for line in records), plan
