"""Order and numbers of linked tool calls. The calls are made up for the test."""

from __future__ import annotations

import json
import random
from decimal import Decimal

from medalgrid.llm.tool_calls import link_tool_calls

MESSAGE = "conv_id long, turn int, slot int, kind string, call_id string, name string, payload string, after string"
TOOLS = "name string, parameters array<struct<name: string, type: string, required: boolean>>"


def test_calls_follow_the_results_they_use(spark):
    rng, rows, waits = random.Random(3), [], {}
    for conv in range(12):
        calls = [f"c{i}" for i in range(9)]
        for i, call in enumerate(calls):
            waits[conv, call] = rng.choice(calls[:i]) if i and rng.random() < 0.8 else None
        log = [(kind, call) for call in calls for kind in ("call", "result", "result")[: rng.randint(1, 3)]]
        rng.shuffle(log)
        rows += [(conv, turn, 0, kind, call, "t", f'{{"n":{turn}}}', waits[conv, call] if kind == "call" else None) for turn, (kind, call) in enumerate(log)]
    linked = link_tool_calls(spark.createDataFrame(rows, MESSAGE), spark.createDataFrame([("t", [("n", "integer", True)])], TOOLS))
    order: dict = {}
    for r in linked.orderBy("conv_id", "place").collect():
        order.setdefault(r.conv_id, []).append((r.kind, r.call_id))
    assert sum(map(len, order.values())) == len(rows)
    for (conv, call), before in waits.items():
        at = order[conv].index(("call", call))
        earlier = [i for i, m in enumerate(order[conv]) if before and m[1] == before]
        assert all(i < at for i in earlier)
        assert all(i > at for i, m in enumerate(order[conv]) if m == ("result", call))


def test_numbers_keep_their_digits(spark):
    same = [["1e2", "100", "100.0", "1.00E+2"], ["-0.5", "-5e-1", "-0.50"], ["0", "-0", "0.0e7"], ["12345678901234567890123456789012345678901234", "12345678901234567890123456789012345678901234.0"], ["1e400", "10e399"], ["1.25e-40", "0.125e-39"]]
    texts = ['"7"', '"7"', '"a\\"7"', '"1e2, \\\\"', "true", "null", '"é\\n"', "[1,{\"b\":2.0,\"a\":\"2.0\"}]"]
    values = [n for group in same for n in group] + texts
    rows = [(1, i, 0, "call", f"c{i}", "t", f'{{ "v" : {v} }}', None) for i, v in enumerate(values)] + [(1, 999, 0, "call", "bad", "t", "{1e2", None), (1, 998, 0, "call", "\ue0005", "\ue000", '{"\ue0005":"\ue0007"}', None)]
    found = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(rows, MESSAGE), spark.createDataFrame([], TOOLS)).collect()}
    read = lambda text: json.loads(text, parse_int=Decimal, parse_float=Decimal)
    lines = [found[f"c{i}"].line for i in range(len(values))]
    for value, line in zip(values, lines):
        assert read(line)["arguments"]["v"] == read(value), (value, line)
    at = 0
    for group in same:
        assert len({line.replace(f'"c{at + i}"', "") for i, line in enumerate(lines[at:at + len(group)])}) == 1
        at += len(group)
    assert json.loads(found["\ue0005"].line) == {"arguments": {"\ue0005": "\ue0007"}, "id": "\ue0005", "name": "\ue000", "type": "call"}
    assert "arguments" not in json.loads(found["bad"].line)
