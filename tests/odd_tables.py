"""Generate small random input tables dominated by edge cases: nulls, duplicates, ties and boundary values.

All data is synthetic, and much of it is deliberately malformed.
"""

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.rows import address, digest, encode_event_data, make_log, uppercase_hex, utc
from tidegauge import schemas
from tidegauge.functions.abi import PUBLISH_TOPIC
from tidegauge.settings import PUBLISHER_ADDRESS, REGISTRY_ADDRESS

SCHEMAS = {
    "token_transfers": schemas.TRANSFERS,
    "tokens": schemas.TOKENS,
    "trusted_tokens": schemas.TRUSTED_TOKENS,
    "address_book": schemas.ADDRESS_BOOK,
    "book_additions": schemas.ADDRESS_BOOK,
    "flows_daily": schemas.FLOWS,
    "bridge_flows_anoms": schemas.ANOMALIES,
    "briefing_requests": schemas.BRIEFING_REQUESTS,
    "model_replies": schemas.MODEL_REPLIES,
    "daily_briefings": schemas.BRIEFINGS,
    "tx_receipts": schemas.RECEIPTS,
    "proof_requests": schemas.PROOF_REQUESTS,
    "proof_files": schemas.PROOF_FILES,
    "recent_proof_files": schemas.PROOF_FILES,
}

DAYS = [date(2025, 7, 26) + timedelta(days=n) for n in range(14)]
CHAINS = ["ethereum", "Ethereum", "a|b", "", "链🙂", "链\uffee"]
BRIDGES = ["one", "two", "unknown", "", 'q"%s\\']
BRIDGE_ADDRESSES = [address(0xB0 + n) for n in range(5)]
WALLETS = [address(0xA0 + n) for n in range(14)]


def write_tables(output_dir: Path, seed: int | None) -> Path:
    """Write all input tables to ``output_dir`` as Parquet, with random rows or, if ``seed`` is None, no rows."""
    for name, schema in SCHEMAS.items():
        rows = (
            []
            if seed is None
            else getattr(EdgeCaseTableGenerator(f"{seed} {name}"), name)()
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
    return output_dir


class EdgeCaseTableGenerator(random.Random):
    def one_of(self, *options):
        return self.choice(options)

    def any_case(self, hex_text):
        return hex_text and self.one_of(hex_text, hex_text, uppercase_hex(hex_text))

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 4)

    def instant(self):
        """Return a random timestamp near midnight in Tokyo, in half-hour steps so ties and exact gaps are common."""
        offset = timedelta(days=self.randrange(12), minutes=30 * self.randint(-2, 3))
        return (
            utc("07-26 15:00")
            + offset
            + timedelta(microseconds=self.one_of(0, 0, 0, -1, 1))
        )

    def tokens(self):
        symbols = ["USDC", "usdt", "Dai", "USDC", "FRAX", "TUSD", " USDC", None]
        decimals = ["6", "0", "18", None, "006", "256", "6", "6"]
        rows = [
            (self.any_case(address(0xC0 + n)), s, None, d)
            for n, (s, d) in enumerate(zip(symbols, decimals))
        ]
        return self.with_repeats([*rows, (address(0xC0), "USDE", "rival row", "10")])

    def trusted_tokens(self):
        padded_entry = ("Ethereum", "usdc", uppercase_hex(address(0xC3)) + " ")
        other_chain_entry = ("base", "DAI", address(0xC0))
        return [
            (*entry, None)
            for entry in (
                padded_entry,
                padded_entry,
                other_chain_entry,
                ("ethereum", "USDT", "0xcut"),
            )
        ]

    def address_book(self):
        rows = [
            ("ethereum", bridge, bridge_address, None)
            for bridge, bridge_address in zip(BRIDGES, BRIDGE_ADDRESSES[:4])
        ]
        for _ in range(8):
            bridge_address = self.any_case(self.one_of(None, "", *BRIDGE_ADDRESSES))
            rows.append(
                (
                    self.one_of(None, *CHAINS[:2]),
                    self.one_of(None, "ONE", *BRIDGES),
                    bridge_address,
                    "note",
                )
            )
        return self.with_repeats(rows)

    def book_additions(self):
        addresses = [*BRIDGE_ADDRESSES, WALLETS[0]]
        return self.with_repeats(
            [
                ("ETHEREUM", self.choice(BRIDGES).upper(), uppercase_hex(a), None)
                for a in addresses
            ]
        )

    def token_transfers(self):
        values = [
            None,
            "",
            "0",
            "1",
            "007",
            "500000000",
            "1" + "0" * 6,
            "1" + "0" * 12,
            "9" * 18,
            "9" * 36,
            "-1",
        ]
        rows = []
        for _ in range(700):
            counterparties = [
                self.any_case(self.one_of(None, "", *WALLETS, *BRIDGE_ADDRESSES * 2))
                for _ in range(2)
            ]
            token = self.any_case(
                address(0xC0 + self.one_of(0, 0, 1, 2, self.randrange(9)))
            )
            log_metadata = (
                digest(self.randrange(300)),
                self.randrange(2),
                1,
                self.instant(),
            )
            rows.append((*log_metadata, token, *counterparties, self.choice(values)))
        load_delays = [
            timedelta(minutes=minutes) for minutes in (-3000, 0, 1, 1, 475, 1915, 9000)
        ]
        return [
            (*row, row[3] + self.choice(load_delays)) for row in self.with_repeats(rows)
        ]

    def flows_daily(self):
        amount_strings = (
            "0",
            "0.005",
            "-0.005",
            "-0.004",
            "0.1",
            "-0.1",
            "7",
            "123456789012.000000001",
        )
        amounts = [None, *map(Decimal, amount_strings)]
        keys = [
            key
            for key in product(DAYS, CHAINS, BRIDGES, ["USDC", "DAI"])
            if self.random() < 0.35
        ]
        keys = [key for key in keys if key[0] != DAYS[9]]
        return [
            (*key, *self.choices(amounts, k=3), self.randrange(3), self.randrange(3))
            for key in keys
        ]

    def bridge_flows_anoms(self):
        numbers = [None, float("nan"), float("-inf"), -0.0, 0.0, -3.0, 3.0]
        keys = [
            (self.one_of(None, *DAYS), self.one_of(None, *CHAINS[:3]))
            for _ in range(50)
        ]
        keys += [(DAYS[3], "ethereum")] * 40
        flags = [True, True, False, None]
        return [
            (
                *key,
                self.one_of(None, *BRIDGES),
                *self.choices(numbers, k=2),
                self.choice(flags),
            )
            for key in keys
        ]

    def briefing_requests(self):
        def random_day():
            return self.one_of(
                None,
                None,
                "",
                "2025-02-30",
                "0001-01-01",
                "9999-12-31",
                *map(str, DAYS),
            )

        def random_chain():
            return self.one_of(None, None, "ETHEREUM", " nowhere", *CHAINS)

        def random_body():
            valid_json = json.dumps(
                {
                    "day": self.one_of(random_day(), random_day(), 5),
                    "chain": self.one_of(random_chain(), random_chain(), ["x"]),
                }
            )
            return self.one_of(
                None,
                "",
                "null",
                valid_json,
                valid_json,
                valid_json,
                valid_json[:-1],
                valid_json + "x",
                f"[{valid_json}]",
            )

        return [
            (
                n - 5,
                self.instant(),
                random_day(),
                random_chain(),
                self.random() < 0.8,
                random_body(),
            )
            for n in range(120)
        ]

    def text(self):
        return self.one_of(
            None,
            "",
            "\u2003\n",
            " No Anomaly ",
            "ABNORMAL",
            "显著\u3000",
            "🙂" * 3900,
            "é" * 3901,
        )

    def model_replies(self):
        request_ids = self.sample(range(-5, 130), 100)
        errors = [None, None, None, ""]
        return self.with_repeats(
            [
                (n, "writer", self.text(), self.choice(errors), self.instant())
                for n in request_ids
            ]
        )

    def daily_briefings(self):
        def random_snapshot():
            net_amounts = [None, "0.005", "-1.20", "many", 2.5, 3]
            element = {
                "bridge": self.one_of(None, 1, *BRIDGES),
                "token_symbol": "USDC",
                "level": self.one_of(None, "_CHAIN"),
                self.one_of("net_usd", "net_usd_d"): self.choice(net_amounts),
            }
            valid_json = json.dumps([self.one_of(None, "text", {}), element])
            return self.one_of(
                None,
                "",
                "null",
                "{}",
                "[]",
                valid_json[:-1],
                valid_json,
                valid_json,
                valid_json,
                valid_json,
            )

        keys = self.sample(list(product(DAYS, CHAINS)), 50)
        return [
            (
                *key,
                self.one_of(None, "模" * 11),
                self.text(),
                random_snapshot(),
                self.instant(),
            )
            for key in keys
        ]

    def tx_receipts(self):
        empty_string_hash = (
            "0xc5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
        )

        def random_log():
            day = str(self.choice(DAYS[:4]))
            day_and_chain = self.one_of(
                (day, self.choice(CHAINS)),
                (day, "ethereum"),
                (day + "|a", "b"),
                ("soon", ""),
            )
            summary_hash = self.one_of(digest(0), empty_string_hash)
            encoded_data = encode_event_data(
                *day_and_chain,
                summary_hash,
                flag=self.one_of(0, 2**200),
                rows=self.one_of(3, 2**63),
            )
            data = self.one_of(
                None,
                encoded_data[:500],
                encoded_data + "f",
                encode_event_data(b"\xc3"),
                *[self.any_case(encoded_data)] * 8,
            )
            topics = self.one_of(
                None,
                [],
                [None],
                [digest(1), PUBLISH_TOPIC],
                *[[self.any_case(PUBLISH_TOPIC)]] * 8,
            )
            contract = self.any_case(
                self.one_of(None, WALLETS[0], *[REGISTRY_ADDRESS] * 6)
            )
            return make_log(data, self.one_of(None, 0, 1), contract, topics)

        rows = []
        for number in range(0xA0, 0xFF):
            logs = self.one_of(
                None, [None], *[[random_log() for _ in range(self.randrange(4))]] * 8
            )
            sender = self.any_case(self.one_of(PUBLISHER_ADDRESS, WALLETS[1]))
            rows.append(
                (
                    digest(number),
                    4000 * self.randrange(8),
                    self.instant(),
                    sender,
                    self.randrange(2),
                    logs,
                )
            )
        return self.with_repeats(rows)

    def proof_requests(self):
        hashes = [self.any_case(digest(self.randrange(0x98, 0xFF))) for _ in range(120)]
        return [
            (n, self.one_of(None, "", h, h, h, h[2:], h.upper(), h + " "))
            for n, h in enumerate(hashes)
        ]

    def proof_files(self):
        def random_content():
            record = {
                "contract": self.any_case(
                    self.one_of(REGISTRY_ADDRESS, REGISTRY_ADDRESS, WALLETS[0])
                ),
                "txHash": self.any_case(digest(self.randrange(0x90, 0xB0))),
                "blockNumber": self.one_of(-1, 5, 2**63 - 1),
                "day": self.one_of("", "2024-11-01"),
                "chain": self.choice(CHAINS[2:5]),
                "summaryHash": self.any_case(digest(self.one_of(0xA, 0xB))),
                "hasAnomaly": self.random() < 0.5,
                "evidenceRows": 1,
                "model": "line\nbreak",
                "uri": "",
            }
            if self.random() < 0.3:
                record[self.choice(list(record))] = self.one_of(
                    None, 1.5, 2**63, [], "text"
                )
            valid_json = json.dumps(record, indent=self.one_of(None, 2))
            return self.one_of(
                "", valid_json[:-1], f"[{valid_json}]", *[valid_json] * 9
            )

        return [
            (f"proof-{n}.json", random_content(), utc(self.one_of("01-01", "01-02")))
            for n in range(80)
        ]

    recent_proof_files = proof_files
