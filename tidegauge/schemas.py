"""Explicit schemas for the input tables. Schema inference is never used."""

from functools import cache

from pyspark.sql.types import StructType

# ``value`` is a uint256 of up to 78 digits, which exceeds the precision of every Spark numeric type.
TRANSFERS = """
    transaction_hash string, log_index bigint, block_number bigint, block_timestamp timestamp,
    token_address string, from_address string, to_address string, value string, loaded_at timestamp
"""

TOKENS = "address string, symbol string, name string, decimals string"

TRUSTED_TOKENS = "chain string, token_symbol string, token_address string, notes string"

ADDRESS_BOOK = "chain string, bridge string, bridge_address string, notes string"

FLOWS = """
    day date, chain string, bridge string, token_symbol string,
    in_amount_usd decimal(38,9), out_amount_usd decimal(38,9), net_amount_usd decimal(38,9),
    tx_count bigint, unique_wallets bigint
"""

ANOMALIES = """
    day date, chain string, bridge string, zscore_30d double, net_usd double, is_anom_bridge boolean
"""

BRIEFING_REQUESTS = """
    request_id bigint, received_at timestamp, query_day string, query_chain string,
    is_json boolean, body string
"""

MODEL_REPLIES = """
    request_id bigint, model string, reply_text string, error_text string, replied_at timestamp
"""

BRIEFINGS = """
    day date, chain string, model string, summary_text string, source_rows_json string,
    created_at timestamp
"""

RECEIPTS = """
    tx_hash string, block_number bigint, block_timestamp timestamp, from_address string, status int,
    logs array<struct<log_index: int, address: string, topics: array<string>, data: string>>
"""

PROOF_REQUESTS = "lookup_id bigint, tx_hash string"

PROOF_FILES = "file_name string, content string, modified_at timestamp"

# The JSON record inside a proof file.
PROOF_RECORD = """
    contract string, txHash string, blockNumber bigint, day string, chain string,
    summaryHash string, hasAnomaly boolean, evidenceRows bigint, model string, uri string
"""


@cache
def struct_type(schema: str) -> StructType:
    """Parse a DDL schema string into a ``StructType``. Requires an active Spark session."""
    return StructType.fromDDL(schema)
