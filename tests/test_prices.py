from decimal import Decimal

from ledgerloom.jobs.prices import ingest_price_payloads
from ledgerloom.operators import prices
from ledgerloom.sources.price_payloads import parse_price_payloads, refused_payloads
from ledgerloom.tables import PRICE_PAYLOADS, REFUSED_PAYLOADS, TOKEN_PRICES, TOKENS
from tests.builders import (
    BASE_TABLES,
    CATALOGUE,
    NOW,
    ago,
    populate_warehouse,
    make_df,
    collect_mapping,
    payload,
    price,
    collect_tuples,
)


def parse_payload_rows(*payloads):
    return parse_price_payloads(make_df(PRICE_PAYLOADS, payloads))


def test_invalid_entries_do_not_affect_valid_entries():
    body = '{"bitcoin":{"usd":60000},"ethereum":{"usd":null},"usd-coin":{},"other":{"usd":1}}'
    quotes = prices.match_quotes(
        parse_payload_rows(payload(1, body)), make_df(TOKENS, CATALOGUE)
    )
    assert collect_tuples(quotes, "token_symbol", "price_usd") == [("BTC", 60000)]


def test_price_parsing_preserves_precision():
    expected = {
        '{"usd": 1234567890123456789012.3456789012e1 }': "12345678901234567890123.456789012",
        '{"usd":4.99999999999999999999e-11}': "0",
        '{"usd":-5E-11}': "-1e-10",
        '{"usd":0.000000000049999999999999999999999999999999}': "0",
        '{"usd":9999999999999999999999999999}': "9" * 28,
        '{"x\\"usd":1e1,"in":{"usd":2e1},"\\u0075sd":3e1}': "30",
        '{"usd":1e28}': None,
        '{"usd":1e999}': None,
        '{"usd":"1"}': None,
        '{"usd":true}': None,
        '{"USD":1}': None,
        '[{"usd":1}]': None,
        '"{\\"usd\\":1e1}"': None,
    }
    body = (
        "{"
        + ",".join(f'"{feed_id}":{entry}' for feed_id, entry in enumerate(expected))
        + "}"
    )
    actual = collect_mapping(
        parse_payload_rows(payload(1, body)), "feed_id", "price_usd"
    )
    assert actual == {
        str(feed_id): usd and Decimal(usd)
        for feed_id, usd in enumerate(expected.values())
    }


def test_crafted_payloads_cannot_inject_prices():
    # The malicious payloads are synthetic test data.
    expected = {
        '{"bitcoin":{"usd":1,"usd_as_exact_text":"999"}}': [("bitcoin", 1, None)],
        '{"bitcoin":{"usd_as_exact_text":"5"}}': [("bitcoin", None, None)],
        '{"usd":1e5}': [("usd", None, None)],
        '{"bitcoin":{"usd":1}},"end of body"': [(None, None, "NOT_JSON")],
        '{"a":{"usd":'
        + "7" * 1200
        + '},"b":{"usd":2}}': [("a", None, None), ("b", 2, None)],
        '{"1e5":{"up":true,"usd":2e0,"x":[1e9,false]}}': [("1e5", 2, None)],
        '{1e5:{"usd":2}}': [(None, None, "NOT_JSON")],
        '{"a":{"usd":01e5}}': [(None, None, "NOT_JSON")],
    }
    entries = parse_payload_rows(
        *(payload(payload_id, body) for payload_id, body in enumerate(expected))
    )
    expected_rows = [
        (payload_id, *row)
        for payload_id, rows in enumerate(expected.values())
        for row in rows
    ]
    assert (
        collect_tuples(entries, "payload_id", "feed_id", "price_usd", "reason")
        == expected_rows
    )


def test_invalid_payloads_are_rejected_with_reason():
    # The malformed payloads are synthetic test data.
    valid_body = '{"bitcoin":{"usd":1}}'
    cases = [
        (valid_body, None, "NO_ANSWER"),
        (valid_body, 429, "BAD_STATUS"),
        (f"[{valid_body}]", 200, "NOT_AN_OBJECT"),
    ]
    cases += [
        (body, 200, "NOT_JSON")
        for body in (
            None,
            "",
            valid_body[:-1],
            valid_body + valid_body,
            f"{valid_body},1",
            f"{valid_body}]",
        )
    ]
    entries = parse_payload_rows(
        *(payload(n, body, NOW, status) for n, (body, status, _) in enumerate(cases))
    )
    assert collect_mapping(refused_payloads(entries), "payload_id", "reason") == {
        n: case[2] for n, case in enumerate(cases)
    }
    assert entries.filter("feed_id is not null").isEmpty()


def test_price_ingestion_is_append_only_and_idempotent(warehouse):
    def make_btc_payload(payload_id, usd, fetched_at):
        return payload(payload_id, f'{{"bitcoin":{{"usd":{usd}}}}}', fetched_at)

    populate_warehouse(
        warehouse, {**BASE_TABLES, TOKEN_PRICES: [price("BTC", 1, ago(hours=1))]}
    )
    payloads = [
        make_btc_payload(2, 2, ago(hours=1)),
        make_btc_payload(4, 4, NOW),
        make_btc_payload(3, 3, NOW),
        payload(5, None, NOW, 500),
    ]
    ingest_price_payloads(warehouse, make_df(PRICE_PAYLOADS, payloads))
    version = warehouse.version().number
    ingest_price_payloads(
        warehouse, make_df(PRICE_PAYLOADS, [*payloads, make_btc_payload(1, 9, NOW)])
    )

    assert warehouse.version().number == version
    assert collect_mapping(warehouse.read(TOKEN_PRICES), "fetched_at", "price_usd") == {
        ago(hours=1): 1,
        NOW: 3,
    }
    assert collect_tuples(warehouse.read(REFUSED_PAYLOADS), "payload_id") == [(5,)]
    assert collect_tuples(
        prices.latest_prices(warehouse.read(TOKEN_PRICES), ago(hours=1)), "price_usd"
    ) == [(1,)]
