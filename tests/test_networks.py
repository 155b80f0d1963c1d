"""Heavy networks against a count of every network of small invented logs."""

from __future__ import annotations

import ipaddress
import random

import pytest

from linetally import warehouse
from linetally.plans import networks
from tests.lines import make_lines


def plain_networks(addresses, share):
    """The same choice, one length after the other, with the addresses of listed networks taken out."""
    left, listed = list(addresses), []
    for length in range(128, -1, -1):
        for network in {ipaddress.ip_network((one, length), strict=False) for one in left if length <= one.max_prefixlen}:
            own = [one for one in left if one.version == network.version and one in network]
            if len(own) >= share * len(addresses):
                listed.append((network, sum(one.version == network.version and one in network for one in addresses), len(own)))
                left = [one for one in left if one.version != network.version or one not in network]
    return listed


@pytest.mark.parametrize("share", [0.25, 0.125, 1.0])
def test_networks_equal_a_plain_count(spark, share):
    choice = random.Random(7)
    texts = [f"10.{choice.choice([0, 0, 1, 200])}.{choice.randrange(3)}.{choice.randrange(9)}" for _ in range(60)]
    texts += [choice.choice(["2001:db8::%x", "2001:DB8:0:0:1::%x", "::ffff:1.2.3.%d"]) % choice.randrange(9) for _ in range(36)]
    addresses = [ipaddress.ip_address(text) for text in texts]
    bad = ["010.0.0.1", " 10.0.0.1", "10.0.0", "fe80::1%eth0", "", "1.2.3.4.5", "::g"]
    lines = make_lines(spark, [f"{text} -- x" for text in texts + bad] + ["10.0.0.1 - - x"])
    found = {row["network"]: (row["requests"], row["own_requests"]) for row in networks.heavy_networks(lines, share).collect()}
    expected = {(network.version, int(network.network_address), network.prefixlen): counts for network, *counts in plain_networks(addresses, share)}
    assert {(one.version, int(one.network_address), one.prefixlen): list(found[text])
            for text in found for one in [ipaddress.ip_network(text)]} == expected
    assert all("." not in text or ":" not in text for text in found)


def test_names_and_limits(spark, data_root):
    assert networks.network_name("4") == "0.0.0.0/0" and networks.network_name("6") == "::/0"
    assert networks.network_name(networks._bits("::ffff:1.2.3.4")) == "::ffff:102:304/128"
    found = warehouse.heavy_networks(spark, f"{data_root}/sf0.01").collect()
    total = warehouse.typed_requests(spark, f"{data_root}/sf0.01").count()
    assert found and sum(row["own_requests"] for row in found) <= total
    assert networks.heavy_networks(make_lines(spark, ["no address"])).count() == 0
    with pytest.raises(ValueError):
        networks.heavy_networks(make_lines(spark, [""]), 0)
