"""The networks that send most requests, of any size, for both kinds of addresses."""

from __future__ import annotations

import ipaddress
import math
from collections import Counter
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linetally.operators.logs import count_by_ip
from linetally.plans.logs import access_log_table
from linetally.session import saved

SHARE = 0.01


def _bits(text: str) -> str | None:
    """An address as `4` or `6` and its bits; null for any other text, and for addresses with a zone."""
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return None if "%" in text else f"{address.version}{int(address):0{address.max_prefixlen}b}"


@F.pandas_udf(StringType())
def address_bits(texts: pd.Series) -> pd.Series:
    return texts.map(_bits)


def network_name(prefix: str) -> str:
    """The network of all addresses that begin with these bits: its first address and their number."""
    length, bits = len(prefix) - 1, prefix[1:]
    if prefix[0] == "4":
        return f"{ipaddress.IPv4Address(int(bits.ljust(32, '0'), 2))}/{length}"
    address = ipaddress.IPv6Address(int(bits.ljust(128, "0"), 2))
    mapped = address.ipv4_mapped  # some versions of Python write these with dots
    name = f"::ffff:{int(mapped) >> 16:x}:{int(mapped) & 0xFFFF:x}" if mapped is not None else str(address)
    return f"{name}/{length}"


def listed_networks(requests: dict[str, int], least: int) -> list[tuple[str, int, int]]:
    """(prefix, requests, own requests) of the networks with at least `least` requests outside of smaller listed ones."""
    listed, inside = [], Counter()  # requests in listed networks below each network
    for prefix in sorted(requests, key=len, reverse=True):
        own = requests[prefix] - inside[prefix]
        if own >= least:
            listed.append((prefix, requests[prefix], own))
            inside.update({prefix[:length]: own for length in range(1, len(prefix))})
    return listed


def heavy_networks(lines: DataFrame, share: float = SHARE) -> DataFrame:
    """(network, requests, own_requests) of every network that sends at least `share` of all requests by itself.

    A network is all IPv4 or all IPv6 addresses with the same first bits. From the smallest to the
    largest, one is listed when its requests outside of smaller listed ones reach the share. Lines
    without a readable address do not count.

    Requests are counted by address, then by each network that holds it. Only networks with the share
    in all can be listed. There are at most 1 / `share` of them for each of the 162 lengths, so
    choosing among them is small work, whatever the size of the log.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    spark = lines.sparkSession
    addresses = count_by_ip(access_log_table(lines, strict=False).where("ip is not null"))
    addresses = saved(addresses.select(address_bits("ip").alias("bits"), "requests").where("bits is not null"))
    total = addresses.agg(F.sum("requests")).first()[0] or 0
    least = max(math.ceil(Decimal(str(share)) * total), 1)
    networks = F.transform(F.sequence(F.lit(1), F.length("bits")), lambda length: F.left("bits", length))
    heavy = addresses.select(F.explode(networks).alias("prefix"), "requests").groupBy("prefix").agg(
        F.sum("requests").alias("requests")).where(F.col("requests") >= least)
    listed = listed_networks({row["prefix"]: row["requests"] for row in heavy.collect()}, least)
    return spark.createDataFrame([(network_name(prefix), requests, own) for prefix, requests, own in listed],
                                 "network string, requests bigint, own_requests bigint")
