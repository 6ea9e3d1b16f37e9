"""Groups of subscribers that are tied together by the handsets they used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellframe.operators.components import components
from cellframe.session import run_folder

DEVICE_DIGITS = 14  # an IMEI's type and serial number; what follows is a check digit or software version


def device_uses(calls: DataFrame) -> DataFrame:
    """(phone, device) of every call whose IMEI starts with 14 digits; other IMEIs name no device."""
    device = F.substring("imei", 1, DEVICE_DIGITS)
    return calls.select("phone", device.alias("device")).where(F.col("device").rlike(f"^[0-9]{{{DEVICE_DIGITS}}}\\z"))


def device_groups(uses: DataFrame) -> DataFrame:
    """One row per phone of ``uses`` (phone, device): its group, the group's phones and devices, and its own devices.

    Phones that used one device are in one group, directly or through others; ``group_id`` is the group's lowest phone.
    A device ties each of its phones to the lowest of them only, so a device of many phones adds no more ties than uses.
    """
    spark = uses.sparkSession
    folder = run_folder(spark, "device-uses")
    uses.select("phone", "device").dropna().distinct().write.parquet(folder)
    uses = spark.read.parquet(folder)
    devices = uses.groupBy("device").agg(F.min("phone").alias("first"))
    ties = uses.join(devices, "device").where("phone <> first").select(F.col("phone").alias("a"), F.col("first").alias("b"))
    groups = components(ties).select(F.col("node").alias("phone"), "component")
    # each device counts once, at its lowest phone
    counted = devices.groupBy(F.col("first").alias("phone")).agg(F.count("*").alias("counted"))
    phones = uses.groupBy("phone").agg(F.count("*").alias("own_devices"))
    phones = phones.join(counted, "phone", "left").join(groups, "phone", "left").select(
        "phone", F.coalesce("component", "phone").alias("group_id"), "own_devices", "counted")
    totals = phones.groupBy("group_id").agg(F.count("*").alias("phones"), F.sum("counted").alias("devices"))
    return phones.join(totals, "group_id").select("phone", "group_id", "phones", "devices", "own_devices")
