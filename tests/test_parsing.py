"""Payload parsing, address checks and JSON round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from clickguard.functions.json import parse_event, parse_event_lenient, with_event
from clickguard.functions.network import is_valid_ip, subnet
from clickguard.functions.text import strip_control

# Made-up payload texts covering the kinds of damage seen in collector files.
LINES = {
    "good": '{"unix_time":12,"category_id":3,"ip":"a","event":"view"}',
    "single": "{'ip':'a','event':'view'}",
    "unquoted_names": '{ip:"a",event:"view"}',
    "unquoted_values": "{ip:a,event:view}",
    "array": "[1]",
    "number": "42",
    "null": "null",
    "truncated": '{"unix_time": 17724',
    "bad": "{bad",
    "bom": '﻿{"ip":"b","event":"click"}',
    "text_number": '{"unix_time":"12","category_id":3,"ip":"a","event":"view"}',
    "fraction": '{"unix_time":12.5,"ip":"a","event":"view"}',
    "extra": '{"unix_time":12,"ip":"a","event":"view","x":1,"ref":"https://e.x/?q=1"}',
    "missing": '{"ip":"a","event":"click"}',
    "nulls": '{"unix_time":null,"category_id":null,"ip":null,"event":null}',
    "padded": ' \t{"ip":"a","event":"click"}\r ',
    "empty_object": "{}",
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(list(LINES.items()), "name STRING, line STRING")
    df = df.withColumn("text", strip_control("line"))
    rows = df.select("name", parse_event(F.col("text")).alias("s"),
                     parse_event_lenient(F.col("text")).alias("l")).collect()
    return {r["name"]: (r["s"], r["l"]) for r in rows}


@pytest.mark.parametrize("name,ok", [
    ("good", True), ("single", True), ("unquoted_names", False), ("unquoted_values", False),
    ("array", False), ("number", False), ("null", False), ("truncated", False), ("bad", False),
    ("bom", False), ("text_number", True), ("fraction", True), ("extra", True),
    ("missing", True), ("nulls", True), ("padded", True), ("empty_object", True),
])
def test_strict_validity(parsed, name, ok):
    assert parsed[name][0]["ok"] is ok


def test_strict_fields(parsed):
    good = parsed["good"][0]
    assert (good["unix_time"], good["category_id"], good["ip"], good["event"]) == (12, 3, "a", "view")
    assert parsed["text_number"][0]["unix_time"] is None
    assert parsed["fraction"][0]["unix_time"] is None
    assert parsed["single"][0]["ip"] == "a"
    assert parsed["missing"][0]["unix_time"] is None
    assert parsed["array"][0]["ip"] is None


@pytest.mark.parametrize("name,ok", [
    ("good", True), ("single", True), ("unquoted_names", True), ("unquoted_values", False),
    ("array", False), ("number", False), ("null", False), ("truncated", False), ("bad", False),
    ("bom", False), ("text_number", True), ("fraction", False), ("missing", True),
])
def test_lenient_validity(parsed, name, ok):
    assert parsed[name][1]["ok"] is ok


def test_lenient_fields(parsed):
    assert parsed["text_number"][1]["unix_time"] == 12
    missing = parsed["missing"][1]
    assert (missing["unix_time"], missing["category_id"], missing["ip"]) == (0, 0, "a")
    nulls = parsed["nulls"][1]
    assert (nulls["unix_time"], nulls["category_id"], nulls["ip"], nulls["event"]) == (0, 0, None, None)
    assert parsed["unquoted_names"][1]["event"] == "view"
    assert parsed["array"][1]["ip"] is None


@pytest.mark.parametrize("ip,valid", [
    ("10.0.0.1", True), ("255.255.255.255", True), ("256.1.1.1", False), ("1.2.3", False),
    ("01.2.3.4", False), (" 10.0.0.1", False), ("10.0.0.1\n", False), ("unknown", False),
    ("2001:0db8:0000:4d40:cf2b:8517:7df5:a4f8", True), ("2001:db8::1", True), ("::1", True),
    ("::", True), ("2001:db8:::1", False), ("1:2:3:4:5:6:7:8:9", False), ("2001:db8::g", False),
])
def test_address_validation(spark, ip, valid):
    assert spark.range(1).select(is_valid_ip(F.lit(ip))).first()[0] is valid


@pytest.mark.parametrize("ip,net", [
    ("10.0.12.7", "10.0.12.0/24"), ("2001:0DB8:0000:4d40:cf2b::1", "2001:0db8:0000::/48"),
    ("unknown", "other"), ("10.0.0.1 ", "other"),
])
def test_subnets(spark, ip, net):
    assert spark.range(1).select(subnet(F.lit(ip))).first()[0] == net


def test_a_filter_on_parsed_fields_does_not_parse_again(spark):
    lines = spark.createDataFrame([('{"event": "view", "ip": "a", "unix_time": 1}',)], "text STRING")
    usable = with_event(lines, "text").where("e.ok AND e.event = 'view' AND e.ip IS NOT NULL")
    assert usable.count() == 1
    assert usable._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
