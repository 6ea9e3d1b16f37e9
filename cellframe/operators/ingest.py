"""Parsers that turn raw device log lines into typed security tables.

Input is a line table ``(path, line_no, feed, received_at, line)``; every parser is a projection over it built from
``split``/``regexp_extract`` expressions, so parsing runs inside whole-stage codegen on every executor. Lines that
fail a parser's shape check are returned separately as rejects rather than dropped silently.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.operators.sequence import with_run_number


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _fields(line: Column, sep: str) -> Column:
    """Split keeping empty and trailing fields (``sep`` is a regular expression)."""
    return F.split(line, sep, -1)


def _reject(lines: DataFrame, keep: Column, reason: str) -> DataFrame:
    return lines.where(~keep).select("path", "line_no", "received_at", "line", F.lit(reason).alias("reason"))


# ---------------------------------------------------------------------------------------------------------------
# Packet-filter syslog
# ---------------------------------------------------------------------------------------------------------------

FIREWALL_MARKER = "filterlog:"
# Zero-based comma fields after the marker, in output column order.
FIREWALL_FIELDS = {
    "interface": 4, "action": 6, "dstip": 19, "dstport": 21, "id": 12, "ipflags": 14, "length": 17,
    "protoname": 16, "reason": 5, "seq": 24, "srcip": 18, "srcport": 20, "tcpflags": 23,
}
FIREWALL_COLUMNS = [
    "interface", "timestamp", "action", "dstip", "dstport", "id", "ipflags", "length", "protoname", "reason", "seq",
    "srcip", "srcport", "tcpflags", "pt_d", "pt_h",
]
FIREWALL_MIN_FIELDS = 17


def parse_firewall(lines: DataFrame) -> Parsed:
    """Packet-filter records to 14 columns plus hour partitions; distinct rows. Short records are rejects."""
    parts = F.split(F.col("line"), FIREWALL_MARKER, -1)
    marked = lines.where(F.size(parts) == 2).select(
        "path", "line_no", "received_at", "line",
        F.get(parts, 0).alias("left"), _fields(F.get(parts, 1), ",").alias("f"),
    )
    ok = F.size("f") >= FIREWALL_MIN_FIELDS
    good = marked.where(ok)
    host_stripped = F.regexp_replace(F.trim(F.col("left")), " [^ ]*$", "")
    cols = {name: F.trim(F.get(F.col("f"), i)) for name, i in FIREWALL_FIELDS.items()}
    cols["timestamp"] = host_stripped
    cols["pt_d"] = F.date_format("received_at", "yyyyMMdd")
    cols["pt_h"] = F.date_format("received_at", "HH")
    rows = good.select(*[cols[c].alias(c) for c in FIREWALL_COLUMNS]).distinct()
    return Parsed(rows, _reject(marked, ok, "fewer than 17 fields"))


def firewall_block_summary(firewall: DataFrame) -> DataFrame:
    """Hourly counts of parsed firewall events by action and protocol, with distinct sources and targets."""
    target = F.when(F.col("dstip").isNotNull() & F.col("dstport").isNotNull(), F.struct("dstip", "dstport"))
    return firewall.groupBy("pt_d", "pt_h", "action", "protoname").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("srcip").alias("sources"),
        F.count_distinct(target).alias("targets"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Delimited device feeds
# ---------------------------------------------------------------------------------------------------------------

DPI_FIELDS = [
    "srciptype", "dstiptype", "trproto", "assettype", "protocol", "srcport", "dstport", "starttime", "endtime",
    "utraffic", "dtraffic", "upackets", "dpackets", "srcip", "dstip", "devtype", "devname", "softname", "softver",
    "vendor", "os", "osver", "nettype",
]

IPS_FIELDS = [
    "time", "report_equipment", "attack_means", "event_name", "source_address", "action", "rule_number",
    "events_number", "agreement_summary", "popularity", "degree_of_danger", "service_type", "network_interface",
    "vlan_id", "destination_address", "source_mac", "destination_mac", "source_port", "destination_port",
    "original_message",
]


def parse_delimited_lines(lines: DataFrame, names: list[str], sep: str, partition: str | None, keep: list[str] | None = None) -> Parsed:
    """Lines with exactly ``len(names)`` fields to columns (text kept, empty as ''); ``partition`` (yyyyMMdd) from
    received_at when given. Columns of the lines named in ``keep`` come first."""
    f = _fields(F.col("line"), sep)
    with_f = lines.withColumn("__f", f)
    ok = F.size("__f") == len(names)
    part = [F.date_format("received_at", "yyyyMMdd").alias(partition)] if partition else []
    rows = with_f.where(ok).select(*(keep or []), *[F.get(F.col("__f"), i).alias(n) for i, n in enumerate(names)], *part)
    return Parsed(rows, _reject(with_f, ok, f"not {len(names)} fields"))


def parse_dpi(lines: DataFrame) -> Parsed:
    """Comma-separated DPI records (23 fields) to flow columns plus ``day``; distinct rows."""
    p = parse_delimited_lines(lines, DPI_FIELDS, ",", "day")
    return Parsed(p.rows.distinct(), p.rejects)


def parse_ips(lines: DataFrame) -> Parsed:
    """Tab-separated intrusion-prevention records (20 fields) plus ``pt_d``; repeats kept."""
    return parse_delimited_lines(lines, IPS_FIELDS, "\t", "pt_d")


# Layouts of the delimited device feeds: field separator, partition column (None when the table has none) and the
# column names in file order, as the devices write them.
DEVICE_FEEDS: dict[str, tuple[str, str | None, list[str]]] = {
    "ips": ("\t", "pt_d", IPS_FIELDS),
    "ips_combined": ("\t", "day", [
        "time", "report_equipment", "attack_means", "event_name", "source_address", "source_port",
        "destination_address", "destination_port", "action", "rule_number", "events_number", "agreement_summary",
        "popularity", "degree_of_danger", "service_type", "network_interface", "vlan_id", "source_mac",
        "destination_mac"]),
    "network_intrusion": ("\t", "pt_d", [
        "time", "report_equipment", "attack_means", "event_name", "events_number", "source_ip", "source_interfance",
        "destination_ip", "destination_interfance", "agreement_summary"]),
    "application_firewall": ("\t", "pt_d", [
        "time", "types", "protocol", "method", "url", "source_area", "source_ip", "source_ip_local", "source_port",
        "destination_area", "destination_ip", "destination_port", "rule_id_number", "reply_status_code",
        "match_policy_name", "description", "severity_level", "action", "hazard_statement"]),
    "network_equipment": ("\t", "pt_d", [
        "time", "source_ip", "attack_type", "source_interface", "attack_packets", "vpn", "times", "reason",
        "local_interface", "local_mac", "local_vlan", "local_ce_vlan", "receive_interface", "receive_mac",
        "receive_vlan", "receive_ce_vlan", "ip_conflict_type"]),
    "nat_sessions": (",", None, [
        "source_address", "ipv4", "ipv6", "source_port", "destination_address", "destination_port",
        "nat_source_address", "nat_source_port", "end_time", "elapsed_time"]),
    "isakmp_vpn": ("\t", "pt_d", [
        "time", "exchange_type", "isakmp_version", "flags", "cookies", "message_id", "packet_length", "payloads",
        "payload_data_length", "doi", "ip", "protocol_id", "spi_size", "transform_id", "encryption_algorithm",
        "hash_algorithm", "authentication_method", "group_description", "life_type", "life_duration", "vendor_id",
        "description"]),
    "isakmp_vpn_csv": (",", None, [
        "times", "exchange_type", "isakmp_version", "flags", "cookies", "message_id", "packet_length", "payloads",
        "payload_data_length", "doi", "ip", "protocol_id", "spi_size", "transform_id", "encryption_algorithm",
        "hash_algorithm", "authentication_method", "group_description", "life_type", "life_duration",
        "notification", "vendor_id", "description"]),
    "ike_failures": ("\t", "pt_d", [
        "time", "ike_p1_sa_establish_fail", "reason", "sa_information", "role", "local_ip", "local_id_type",
        "local_id", "local_port", "retransmissions", "remote_ip", "remote_id_type", "remote_id", "remote_port",
        "received_retransmissions", "inside_vpn_instance", "outside_vpn_instance", "initiator_cookie",
        "responder_cookie", "connection_id", "tunnel_id", "ike_profile_name"]),
    "ssl_vpn": ("\t", None, [
        "time", "sem_id", "ip_source", "port", "url", "language", "ea_port", "login_mode", "app_count",
        "remote_app_count"]),
}


def load_device_feed(lines: DataFrame, feed: str) -> Parsed:
    """Delimited lines of one device feed to its declared columns; lines of the wrong width are rejects."""
    sep, partition, names = DEVICE_FEEDS[feed]
    return parse_delimited_lines(lines, names, sep, partition)


def split_device_file_lines(lines: DataFrame, feed: str) -> Parsed:
    """Lines of device files (``value``, ``file``) to the feed's columns and ``pt_d``, the day in the file's path.

    Texts are kept unchanged, empty as ''. Lines of another width are rejects, with their file.
    """
    sep, _, names = DEVICE_FEEDS[feed]
    day = F.regexp_extract("file", "/pt_d=([^/]*)/", 1)
    cut = lines.select("value", "file", day.alias("pt_d"), _fields(F.col("value"), sep).alias("cut"))
    fits = F.size("cut") == len(names)
    rows = cut.where(fits).select(*[F.get("cut", F.lit(i)).alias(name) for i, name in enumerate(names)], "pt_d")
    return Parsed(rows, cut.where(~fits).select(F.lit(feed).alias("feed"), "file", "pt_d", F.col("value").alias("line")))


# ---------------------------------------------------------------------------------------------------------------
# Multi-line IKE negotiation failures
# ---------------------------------------------------------------------------------------------------------------

IKE_LABELS = DEVICE_FEEDS["ike_failures"][2]
IKE_TIME_FORMAT = "MMM d HH:mm:ss:SSS yyyy"
# Lines per bucket when numbering blocks; any value gives the same blocks, it only bounds per-task work.
IKE_BUCKET_LINES = 100_000


def parse_ike_blocks(lines: DataFrame, placed: bool = False) -> DataFrame:
    """Dash-separated blocks of ``Label: value`` lines (per file, in line order) to one 22-column row per block.

    Block numbers are a running count of separator lines per file, computed per bucket of line numbers so a very
    large file is numbered by many tasks. Within a block the first occurrence of a label wins. ``placed`` adds the path,
    line_no and received_at of each block's first labelled line.
    """
    place = ["path", "line_no", "received_at"] if placed else []
    sep = F.col("line").rlike(r"^-+\z")
    numbered = with_run_number(
        lines.select("path", "line_no", "line", *place[2:]),
        ["path"],
        ["line_no"],
        change=sep,
        bucket=F.floor(F.col("line_no") / IKE_BUCKET_LINES),
        name="block",
    )
    pos = F.instr(F.col("line"), ":")
    label = F.regexp_replace(F.lower(F.trim(F.col("line").substr(F.lit(1), pos - 1))), " ", "_")
    value = F.trim(F.col("line").substr(pos + 1, F.lit(1 << 30)))
    kv = numbered.where(~sep & (pos > 0)).select("path", "block", "line_no", *place[2:], label.alias("label"), value.alias("value"))
    # Every block with a 'label: value' line gives a row; labels outside the 22 columns are ignored.
    at = [F.min(F.struct(*place[1:])).alias("at")] if placed else []
    first = kv.groupBy("path", "block", "label").agg(F.min_by("value", "line_no").alias("value"), *at)
    blocks = first.groupBy("path", "block").agg(
        *[F.max(F.when(F.col("label") == lab, F.col("value"))).alias(lab) for lab in IKE_LABELS], *[F.min("at").alias("at")] * placed
    )
    ts = F.try_to_timestamp(F.col("time"), F.lit(IKE_TIME_FORMAT))
    return blocks.select(
        *(["path", "at.line_no", "at.received_at"] if placed else []), ts.alias("time"), *IKE_LABELS[1:], F.date_format(ts, "yyyyMMdd").alias("pt_d")
    )


# ---------------------------------------------------------------------------------------------------------------
# SSL VPN gateway debug lines
# ---------------------------------------------------------------------------------------------------------------

SSL_VPN_COLUMNS = [
    "time", "sem_id", "ip_source", "port", "url", "language", "ea_port", "login_mode", "app_count", "remote_app_count",
]
# Cookie keys as they appear in the gateway's debug lines, and our column names.
SSL_VPN_COOKIES = {
    "language": "language",
    "ea_port": "EA_port",
    "login_mode": "LoginMode",
    "remote_app_count": "remoteAppCount",
}


def _found(line: Column, pattern: str, group: int = 1) -> Column:
    """The group of the first match, or null when the pattern does not occur."""
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, group))


def parse_ssl_vpn(lines: DataFrame) -> DataFrame:
    """Session id, tunnel address, URL and cookie fields from gateway debug lines; one row per informative line."""
    line = F.col("line")
    fields = {
        "time": _found(line, r"([0-9]{2}:[0-9]{2}:[0-9]{2})"),
        "sem_id": _found(line, r"sem id = ([0-9]+)"),
        "ip_source": _found(line, r"ip (\S+) port ([0-9]+)", 1),
        "port": _found(line, r"ip (\S+) port ([0-9]+)", 2),
        "url": _found(line, r"url=(\S*)"),
        # AppCount must not be the tail of a longer name such as remoteAppCount.
        "app_count": _found(line, r"(?<![A-Za-z0-9_])AppCount=([^;]*);"),
    }
    for col, key in SSL_VPN_COOKIES.items():
        fields[col] = _found(line, key + r"=([^;]*);")
    out = lines.select(*[fields[c].alias(c) for c in SSL_VPN_COLUMNS])
    informative = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in SSL_VPN_COLUMNS[1:]])
    return out.where(informative)
