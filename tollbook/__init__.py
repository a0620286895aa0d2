"""Attribute the transaction fees of a layer-2 chain to the contracts that caused them."""

from tollbook.blocks import BlockRange
from tollbook.pricing import GasPrices
from tollbook.session import build_session
from tollbook.sources.feeds import Feeds
from tollbook.sources.warehouse import Warehouse

__all__ = ["BlockRange", "Feeds", "GasPrices", "Warehouse", "build_session"]
