"""Polling with an injected transport: pacing, failures and the order of requests."""

from __future__ import annotations

import http.client
import json
import time

import pytest

from tickflow.plans.loads import poll_and_load, read_loaded
from tickflow.sources.archive import read_archive
from tickflow.sources.rest import http_transport, poll


def exchange():
    """A transport with answers made up for the test; run 2 fails at its second symbol's book."""
    def connect():
        def get(run_id, endpoint, symbol, params):
            if endpoint == "ticker":
                return 200, json.dumps([{"symbol": s, "price": "1"} for s in ("AAA", "BBB", "CCC")]), None
            if run_id == 2 and (endpoint, symbol) == ("order_book", "BBB"):
                return 503, None, "busy"
            return 200, "{}" if endpoint != "candlestick" else "[]", None
        return get
    return connect


def test_a_run_stops_at_its_first_failure(spark, tmp_path):
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    begun = time.monotonic()
    got = poll(runs, exchange(), str(tmp_path / "a"), tasks=1, rate_per_second=10, on_error="record").orderBy("fetched_at").collect()
    assert time.monotonic() - begun > len(got) / 10  # the rate holds
    requests = {r: [(x["endpoint"], x["symbol"]) for x in got if x["run_id"] == r and x["symbol"]] for r in (1, 2)}
    assert requests[1] == [(e, s) for s in ("AAA", "BBB", "CCC") for e in ("order_book", "candlestick")]
    assert requests[2] == [("order_book", "AAA"), ("candlestick", "AAA"), ("order_book", "BBB")]
    with pytest.raises(Exception, match="503 busy"):
        poll(runs, exchange(), str(tmp_path / "b"), tasks=1, rate_per_second=None)


@pytest.mark.parametrize("n_runs", [1, 3])
def test_runs_share_the_rate(spark, tmp_path, n_runs):
    runs = spark.createDataFrame([(10 + i,) for i in range(n_runs)], "run_id bigint")
    got = poll(runs, exchange(), str(tmp_path / "a"), tasks=4, rate_per_second=20).collect()
    times = sorted(r["fetched_at"] for r in got if r["symbol"])
    seconds = (times[-1] - times[0]).total_seconds()
    assert len(times) == 6 * n_runs
    # no faster than the rate, and not much slower, with one run as with several
    assert (len(times) - n_runs) / 20 <= seconds + 0.02 and seconds <= len(times) / 20 + 1.5


class Connection:
    """Stands in for an HTTP connection; the server made up for the test drops it once."""

    opened, requests, reason, status = 0, [], "OK", 200

    def __init__(self, host, timeout):
        Connection.opened += 1
        self.host = host

    def request(self, method, target, headers):
        Connection.requests.append(target)
        if len(Connection.requests) == 2:
            raise http.client.RemoteDisconnected("closed")

    def getresponse(self):
        return self

    def read(self):
        return b"[]"

    def close(self):
        pass


def test_requests_share_a_connection():
    get = http_transport("https://exchange.example/api", {"ticker": "/ticker", "order_book": "/depth"}, connect=Connection)()
    assert get(1, "ticker", None, {}) == get(1, "order_book", "A B", {"symbol": "A B"}) == (200, "[]", None)
    assert Connection.opened == 1 and Connection.requests == ["/api/ticker"] + ["/api/depth?symbol=A+B"] * 2


def daily(spark, root, answers, run=7):
    """Poll and load one run whose exchange gives ``answers``, made up for the test, or empty JSON."""
    def connect():
        return lambda run_id, endpoint, symbol, params: answers.get(
            (endpoint, symbol), (200, "{}" if endpoint != "candlestick" else "[]", None))
    runs = spark.createDataFrame([(run,)], "run_id bigint")
    report = poll_and_load(spark, "", connect, runs, str(root)).collect()
    assert len(report) == 1
    return tuple(report[0])[1:]


def test_polls_load_whole_or_not_at_all(spark, tmp_path):
    listed = [{"symbol": s, "price": "1"} for s in ("AAA", "BBB", "AAA")]
    candle = [[1, "1", "1", "1", "1", "1", 2, "1", 1, "1", "1", "0"]]
    answers = {("ticker", None): (200, json.dumps(listed), None),
               ("trading_pairs", None): (201, json.dumps({"symbols": [{"symbol": "AAA"}]}), None),
               ("order_book", "AAA"): (200, json.dumps({"lastUpdateId": 1, "bids": [], "asks": []}), None),
               ("candlestick", "AAA"): (200, json.dumps(candle * 2), None)}
    whole = (8, None, None, None, 3, 1, 1, 2)
    assert daily(spark, tmp_path, answers) == whole
    stored = lambda name: read_loaded(spark, f"{tmp_path}/raw", name).count()
    assert [stored(n) for n in ("tickers", "trading_pairs", "order_books", "candlestick_data")] == [3, 1, 1, 2]
    assert read_archive(spark, f"{tmp_path}/archive").count() == 8
    # the same run again replaces its rows, other runs stay
    assert daily(spark, tmp_path, answers | {("candlestick", "AAA"): (200, json.dumps(candle), None)})[-1] == 1
    assert daily(spark, tmp_path, answers, run=8) == whole and stored("candlestick_data") == 3
    # failures end the poll and load nothing
    for place, answer, made in ((("trading_pairs", None), (200, "<html>", None), 2), (("order_book", "BBB"), (None, None, "gone"), 5),
                                (("candlestick", "AAA"), (429, "{}", "slow down"), 4)):
        assert daily(spark, tmp_path / str(made), answers | {place: answer}) == (made, *place, answer[0], 0, 0, 0, 0)
    assert daily(spark, tmp_path / "short", answers | {("candlestick", "BBB"): (200, "[[1, 2]]", None)}) == (8, None, None, None, 0, 0, 0, 0)


def plain_polls(rows) -> set[tuple]:
    """What polling and loading archived responses gives, request by request."""
    answers, out = {}, set()
    for r in sorted(rows, key=lambda r: r["fetched_at"], reverse=True):
        answers[r["run_id"], r["endpoint"], r["symbol"]] = r["http_status"], r["body"]
    for run in {r["run_id"] for r in rows}:
        wanted, sent, loads = [("ticker", None), ("trading_pairs", None)], 0, dict.fromkeys(range(4), 0)
        failure, short, seen = (None, None, None), False, set()
        while sent < len(wanted):
            endpoint, symbol = wanted[sent]
            status, text = answers.get((run, endpoint, symbol), (None, None))
            sent += 1
            try:
                body = json.loads(text or "") if status and 200 <= status <= 299 else ...
            except ValueError:
                body = ...
            if body is ...:
                failure = endpoint, symbol, status
                break
            if endpoint == "ticker":
                wanted += [(e, t.get("symbol")) for t in body for e in ("order_book", "candlestick")]
                loads[0] = len(body)
            elif endpoint == "trading_pairs":
                loads[1] = len(body.get("symbols") or [])
            elif (endpoint, symbol) not in seen:
                seen.add((endpoint, symbol))
                loads[2 if endpoint == "order_book" else 3] += bool(body) if endpoint == "order_book" else len(body)
                short = short or endpoint == "candlestick" and any(len(c) != 12 for c in body)
        out.add((run, sent, *failure, *((0,) * 4 if short or failure[0] else loads.values())))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archived_polls_load_as_plain_ones(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = poll_and_load(spark, base).collect()
    assert len(got) == len({r["run_id"] for r in got})
    assert {tuple(r) for r in got} == plain_polls(spark.read.parquet(f"{base}/api_payloads.parquet").collect())
