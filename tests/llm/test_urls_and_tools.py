"""URL verdicts and tool calls on small made-up rows."""

from __future__ import annotations

from layerhouse.llm.queries import URL_RULES
from layerhouse.llm.tool_calls import link_tool_calls
from layerhouse.llm.url_filter import judge_urls


def test_judge_urls(spark):
    urls = {
        1: ("HTTP://A.Example.ORG/es/1?x=1", "a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("http://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://example.org", "example.org", "", None, "allow"),
        4: ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
        5: ("http://notorg/fr/", "notorg", "/fr/", None, "allow"),
        6: (None, "", "", None, "allow"),
        7: ("no scheme", "", "", None, "allow"),
        8: ("http://b.org/es/", "b.org", "/es/", "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id int, url string, host string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, URL_RULES, min_support=0.9).collect()}
    assert found == {i: u[1:] for i, u in urls.items()}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_link_tool_calls(spark):
    schemas = {"add": {"a": ("integer", True), "b": ("number", False)}}
    calls = spark.createDataFrame(
        [
            (1, "c2", 1, "add", '{"b": 2.5, "a": 1}', ["c1"]),
            (1, "c1", 2, "add", '{"a": 1}', []),
            (1, "c1", 9, "add", '{"b": 7.0, "a": 1e2}', []),
            (1, "bad", 3, "add", '{"a": "x", "z": 1}', None),
            (1, "bad", 4, "add", "{a: 1.0", None),
            (1, "p", 4, "add", '{"a": 1}', ["q"]),
            (1, "q", 5, "add", '{"a": 1}', ["p"]),
            (None, None, None, None, None, None),
        ],
        "conv_id int, call_id string, position bigint, name string, arguments string, needs array<string>",
    )
    results = spark.createDataFrame(
        [(1, "c2", 7, "3.5"), (1, "c1", 6, "1"), (1, "c1", 10, "again 1.0"), (1, "lost", 8, "?")],
        "conv_id int, call_id string, position bigint, content string",
    )
    rows = link_tool_calls(calls.unionAll(calls.limit(1)), results, schemas).collect()
    found = {(r.call_id, r.number): r for r in rows}
    assert len(found) == len(rows)
    assert {k: r.status for k, r in found.items()} == {
        ("c1", 1): "linked", ("c1", 2): "linked", ("c2", 1): "linked", ("bad", 1): "invalid", ("bad", 2): "invalid",
        ("p", 1): "cyclic", ("q", 1): "cyclic", ("lost", 1): "orphan", (None, 1): "invalid",
    }
    assert (found["c1", 1].step, found["c2", 1].step) == (0, 1)
    assert (found["c1", 1].copies, found["c2", 1].copies) == (1, 2)
    assert found["c2", 1].json == '{"arguments":{"a":1,"b":2.5},"id":"c2","name":"add","result":"3.5"}'
    assert found["c1", 2].json == '{"arguments":{"a":100,"b":7},"id":"c1","name":"add","result":"again 1.0"}'
    assert found["bad", 1].errors == ["a is no integer", "z is unknown"]
    assert found["bad", 2].json == '{"arguments":"{a: 1.0","id":"bad","name":"add","result":null}'
    assert link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_whole_numbers_in_any_form_are_integers(spark):
    numbers = {"1": True, "1.0": True, "1e2": True, "12345678901234567890": True, "1.5": False, '"1"': False, "true": False}
    rows = [(1, f"c{i}", i, "add", f'{{"a": {n}}}', None) for i, n in enumerate(numbers)]
    calls = spark.createDataFrame(rows, "conv_id int, call_id string, position bigint, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id int, call_id string, position bigint, content string")
    found = link_tool_calls(calls, results, {"add": {"a": ("integer", True)}}).collect()
    assert {r.position: not r.errors for r in found} == dict(enumerate(numbers.values()))
