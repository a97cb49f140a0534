"""Defaults shared by all jobs. Every function that uses one accepts an argument to override it."""

from dataclasses import dataclass
from datetime import time

CHAIN = "ethereum"
TIME_ZONE = "Asia/Tokyo"

# Local time at which the scheduled run processes the previous day.
DAILY_RUN_TIME = time(7, 55)

# Symbols of the tokens that are valued at one US dollar each.
STABLECOINS = ("USDT", "USDC", "DAI", "TUSD", "USDP", "FRAX", "USDE")

# The registry contract that stores the briefing hashes, and the account that usually publishes them.
REGISTRY_ADDRESS = "0x13375db3793a05ebbb2f84cfde77c796a736b29c"
PUBLISHER_ADDRESS = "0x9772d832c60bfdc53cd562f23e5b74cb7c949319"

ALERT_THRESHOLD_USD = 1_000_000


@dataclass(frozen=True)
class Scope:
    """Settings that determine which transfers count as bridge flows and how they are labelled.

    Stablecoins are matched by symbol, which any token can spoof. Set ``trusted_tokens`` to an
    allowlist of genuine token contract addresses to exclude spoofed tokens.
    """

    chain: str = CHAIN
    time_zone: str = TIME_ZONE
    symbols: tuple[str, ...] = STABLECOINS
    trusted_tokens: tuple[str, ...] | None = None


DEFAULT_SCOPE = Scope()
