"""VPN failures and intrusion alerts matched in a stream: equal to the join over the whole table, however files are cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellframe.plans.security import VPN_ATTACK_MATCHES_SQL
from cellframe.streaming.attacks import vpn_attack_matches
from compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_matches_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_same(vpn_attack_matches(spark, base), duck(base), VPN_ATTACK_MATCHES_SQL)


def test_cut_and_restart_change_nothing(spark, sf, scratch_dir):
    lines = spark.read.parquet(f"{sf}/log_lines.parquet").where("feed in ('ike', 'ips')")
    landing, run = f"{scratch_dir}/log_lines.parquet", {"root": f"{scratch_dir}/root", "checkpoint": f"{scratch_dir}/checkpoint"}
    for part in range(2):  # blocks are torn apart
        lines.where(F.pmod(F.xxhash64("line_no"), F.lit(2)) == part).repartition(2).write.mode("append").parquet(landing)
        found = vpn_attack_matches(spark, scratch_dir, max_files_per_trigger=1, **run)
    assert_same(found, duck(sf), VPN_ATTACK_MATCHES_SQL)
    assert_same(vpn_attack_matches(spark, scratch_dir, **run), duck(sf), VPN_ATTACK_MATCHES_SQL)
